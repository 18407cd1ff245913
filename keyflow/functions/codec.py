"""Binary and JSON codecs of record values.

* Counts travel as 8-byte big-endian two's complement integers.
* Entities travel as UTF-8 JSON objects with a fixed field list; decoding is
  strict, and every payload gets a reason when it cannot be decoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encode_long(n: Column) -> Column:
    """A 64-bit integer as exactly 8 big-endian bytes (hex keeps two's complement)."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def decode_long(b: Column) -> Column:
    """Inverse of encode_long."""
    return F.conv(F.hex(b), 16, -10).cast("bigint")


def encode_json(fields: Sequence[Column]) -> Column:
    """JSON object of `fields` in order, writing null fields as null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


# Payload classes, in the order they are tested.
EMPTY = "empty"
NOT_UTF8 = "not_utf8"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
UNKNOWN_FIELD = "unknown_field"
WRONG_TYPE = "wrong_type"

_BLANKS = "[ \\t\\r\\n]"


class EntityJson:
    """Strict decoder for JSON entity payloads held in a BINARY or STRING column.

    `string_fields`, `int_fields` and `number_fields` name the allowed fields
    by JSON type; missing or null numbers read as 0, missing strings as null.
    Each payload is parsed once into Spark's variant type and cast to a map
    of field variants; every check and field then reads that map, so the
    whole decoder is built-in expressions over one parse.
    """

    TEXT, PARSED, FIELDS = "_json_text", "_json", "_json_fields"

    def __init__(
        self,
        string_fields: Sequence[str],
        int_fields: Sequence[str],
        number_fields: Sequence[str],
        order: Sequence[str],
    ):
        self.string_fields = list(string_fields)
        self.int_fields = list(int_fields)
        self.number_fields = list(number_fields)
        self.order = list(order)

    def parse(self, df: DataFrame, payload: str = "value") -> DataFrame:
        """Add the parsed payload columns that `reason` and `fields` read."""
        text = F.col(payload).cast("string")
        staged = df.withColumn(self.TEXT, text).withColumn(self.PARSED, F.try_parse_json(F.col(self.TEXT)))
        return staged.withColumn(
            self.FIELDS, F.try_variant_get(F.col(self.PARSED), "$", "map<string,variant>")
        )

    def drop_parsed(self, df: DataFrame) -> DataFrame:
        return df.drop(self.TEXT, self.PARSED, self.FIELDS)

    def is_null_entity(self, payload: Column) -> Column:
        """A null payload, or the JSON text null with blanks around it."""
        return payload.isNull() | F.col(self.TEXT).rlike(f"^{_BLANKS}*null{_BLANKS}*$")

    def reason(self, payload: Column) -> Column:
        """Why `payload` cannot be decoded, or null when it can (or is a null entity)."""
        text, parsed, fields = F.col(self.TEXT), F.col(self.PARSED), F.col(self.FIELDS)
        blank = text.rlike(f"^{_BLANKS}*$")
        # Spark's JSON readers stop after the first complete value. Wrapped as
        # '[' + t + ']' and '[' + t + ',0]', a text that is exactly one value
        # gives arrays of 1 and 2 elements; anything after a first value, even
        # a stray ']' closing the wrapper early, breaks one of the two counts.
        one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
        two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
        one_value = parsed.isNotNull() & (F.coalesce(one, F.lit(0)) == 1) & (F.coalesce(two, F.lit(0)) == 2)
        allowed = F.array(*[F.lit(f) for f in self.order])
        unknown = F.size(F.array_except(F.map_keys(fields), allowed)) > 0

        def ftype(name: str) -> Column:
            return F.schema_of_variant(fields[name])

        wrong = F.lit(False)
        for name in self.string_fields:
            t = ftype(name)
            wrong = wrong | ~(t.isNull() | t.isin("STRING", "VOID"))
        for name in self.int_fields:
            t = ftype(name)
            fits = F.try_variant_get(fields[name], "$", "int").isNotNull()
            wrong = wrong | ~(t.isNull() | (t == "VOID") | ((t == "BIGINT") & fits))
        for name in self.number_fields:
            t = ftype(name)
            wrong = wrong | ~(t.isNull() | t.isin("VOID", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"))
        return (
            F.when(self.is_null_entity(payload), F.lit(None).cast("string"))
            .when((F.length(payload) == 0) | blank, F.lit(EMPTY))
            .when(~F.is_valid_utf8(text), F.lit(NOT_UTF8))
            .when(~one_value, F.lit(MALFORMED))
            .when(fields.isNull(), F.lit(NOT_OBJECT))
            .when(unknown, F.lit(UNKNOWN_FIELD))
            .when(wrong, F.lit(WRONG_TYPE))
        )

    def mended(self) -> Column:
        """The payload as JSON text with faults of plain meaning mended; null if it holds no object.

        An object alone in an array is taken out, unknown fields go, and
        integers in quotes or with a fraction become integers. The text may
        still be undecodable.
        """
        alone = F.json_array_length(F.col(self.TEXT)) == 1
        inner = F.try_variant_get(F.col(self.PARSED), "$[0]", "map<string,variant>")
        known = F.map_filter(F.coalesce(F.col(self.FIELDS), F.when(alone, inner)), lambda name, _: name.isin(self.order))

        def mend(name: Column, value: Column) -> Column:
            kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
            whole = F.when((kind == "STRING") & text.rlike(r"^-?(0|[1-9][0-9]*)\z"), text).when(
                kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "double").try_cast("int").cast("string")
            )
            return F.when(name.isin(self.int_fields) & whole.isNotNull(), F.try_parse_json(whole)).otherwise(value)

        return F.to_json(F.transform_values(known, mend))

    def fields(self) -> list[Column]:
        """Typed fields of a decodable payload, in declared order."""
        fields = F.col(self.FIELDS)
        cols = {}
        for name in self.string_fields:
            cols[name] = F.try_variant_get(fields[name], "$", "string")
        for name in self.int_fields:
            cols[name] = F.coalesce(F.try_variant_get(fields[name], "$", "int"), F.lit(0))
        for name in self.number_fields:
            cols[name] = F.coalesce(F.try_variant_get(fields[name], "$", "double"), F.lit(0.0))
        return [cols[n].alias(n) for n in self.order]


# The student entity: field names and JSON types of its payload.
STUDENT_FIELDS = ["id", "name", "age", "course", "latitude", "longitude"]
STUDENT_JSON = EntityJson(
    string_fields=["id", "name", "course"],
    int_fields=["age"],
    number_fields=["latitude", "longitude"],
    order=STUDENT_FIELDS,
)
