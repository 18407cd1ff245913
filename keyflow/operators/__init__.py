"""DataFrame -> DataFrame operators over records, tokens and changelogs."""
