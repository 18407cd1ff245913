"""Reading topic landings and consumer positions; writing topic folders and text sinks."""
