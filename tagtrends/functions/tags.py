"""Tag lists embedded as JSON text.

Film records carry their genres, plot keywords, production companies,
countries and spoken languages as JSON arrays of small objects inside a text
cell.  A :class:`TagSource` names the cell and the object fields to lift;
:func:`parse_tags` turns the cell into a typed array and classifies it:

``none``
    NULL, an empty array, or (for sources that allow it) text without any
    ``id`` key: the record simply has no tags of this kind.
``valid``
    a JSON array of objects whose required fields are present and typed;
    key order, spacing and extra keys do not matter, escapes are decoded;
    fields that are not required may be missing or null.
``invalid``
    anything else: truncated JSON, text after the array, single quotes, quoted
    ids, names that are not strings, a bare object, an array of non-objects,
    an id beyond its integer width.

Everything is built from ``from_json`` and higher-order array functions, so
the parse runs in the JVM without a Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE = "none"
VALID = "valid"
INVALID = "invalid"

# JSON parse options: strict quoting, so single-quoted pseudo-JSON is invalid.
STRICT_JSON = {"allowSingleQuotes": "false"}


@dataclass(frozen=True)
class TagField:
    """One object field lifted from a JSON tag element."""

    key: str  # key inside the JSON object
    name: str  # output column name
    dtype: str  # Spark SQL type of the output column ("int" means a 32-bit id)
    required: bool = True


@dataclass(frozen=True)
class TagSource:
    """Where a tag list lives and what each element must hold."""

    column: str
    fields: tuple[TagField, ...]
    # True when text lacking any "id" key means "no tags" rather than invalid.
    no_id_means_none: bool = False

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def json_schema(self) -> str:
        return "array<struct<" + ", ".join(f"`{f.key}`: variant" for f in self.fields) + ">>"


GENRES = TagSource(
    "genres",
    (TagField("id", "genre_id", "int"), TagField("name", "genre_name", "string")),
    no_id_means_none=True,
)
KEYWORDS = TagSource(
    "keywords",
    (TagField("id", "keyword_id", "bigint"), TagField("name", "keyword_name", "string")),
)
COMPANIES = TagSource(
    "production_companies",
    (TagField("id", "company_id", "bigint"), TagField("name", "company_name", "string")),
)
COUNTRIES = TagSource(
    "production_countries",
    (
        TagField("iso_3166_1", "country_code", "string"),
        TagField("name", "country_name", "string"),
    ),
)
LANGUAGES = TagSource(
    "spoken_languages",
    (
        TagField("iso_639_1", "language_code", "string"),
        TagField("name", "language_name", "string"),
    ),
)
CAST = TagSource(
    "cast",
    (
        TagField("id", "person_id", "bigint", required=False),
        TagField("name", "name", "string", required=False),
        TagField("character", "character", "string", required=False),
        TagField("order", "billing", "int", required=False),
        TagField("gender", "gender", "int", required=False),
        TagField("credit_id", "credit_id", "string", required=False),
    ),
)
CREW = TagSource(
    "crew",
    (
        TagField("id", "person_id", "bigint", required=False),
        TagField("name", "name", "string", required=False),
        TagField("department", "department", "string", required=False),
        TagField("job", "job", "string", required=False),
        TagField("gender", "gender", "int", required=False),
        TagField("credit_id", "credit_id", "string", required=False),
    ),
)


# JSON types, as Spark names them in a variant, that a field of each SQL type accepts.
_JSON_TYPES = {"string": "STRING", "int": "BIGINT", "bigint": "BIGINT"}


def is_whole_array(text: Column) -> Column:
    """True when text is one complete JSON array, with nothing but blanks around it.

    Spark's JSON functions stop reading at the end of the first value.  As
    the only field of an object the text has to be complete.
    """
    keys = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))
    return F.coalesce(text.rlike(r"\]\s*$") & (F.size(keys) == 1) & F.json_array_length(text).isNotNull(), F.lit(False))


def classify_tags(source: TagSource, text: Column, parsed: Column, whole: Column) -> Column:
    """The ``(status, tags)`` struct from a cell, its parse and whether it is a whole array.

    A field must have its own JSON type: a number is no name, and a quoted
    number is no id.  Only fields that are not required may be missing or null.
    """

    def bad_element(e: Column) -> Column:
        cond = e.isNull()
        for f in source.fields:
            kind = F.coalesce(F.schema_of_variant(e[f.key]), F.lit("VOID"))
            right = kind == _JSON_TYPES[f.dtype]
            if f.dtype != "string":
                right = right & F.try_variant_get(e[f.key], "$", f.dtype).isNotNull()
            cond = cond | ~(right if f.required else right | (kind == "VOID"))
        return cond

    ok = whole & parsed.isNotNull() & ~F.exists(parsed, bad_element)
    empty = text.isNull() | (ok & (F.size(parsed) == 0))
    if source.no_id_means_none:
        empty = empty | ~text.contains("id")
    status = F.when(empty, F.lit(NONE)).when(ok, F.lit(VALID)).otherwise(F.lit(INVALID))

    def lift(e: Column) -> Column:
        return F.struct(*[F.try_variant_get(e[f.key], "$", f.dtype).alias(f.name) for f in source.fields])

    tags = F.when(status == VALID, F.transform(parsed, lift))
    return F.struct(status.alias("status"), tags.alias("tags"))


def parse_json(source: TagSource, text: Column) -> Column:
    """The parse of a tag cell, each field with its JSON type (NULL when it is not valid JSON)."""
    return F.from_json(text, source.json_schema(), STRICT_JSON)


def parse_tags(source: TagSource, text: Column | None = None) -> Column:
    """A struct ``(status string, tags array<struct<...>>)`` for one tag cell.

    ``tags`` holds the lifted fields under their output names and is NULL
    unless ``status`` is ``valid``.  As a single expression this repeats the
    JSON parse; :func:`tagtrends.operators.tags.with_tags` parses once.
    """
    c = F.col(source.column) if text is None else text
    return classify_tags(source, c, parse_json(source, c), is_whole_array(c))


def is_array_of_objects(text: Column) -> Column:
    """True when non-null text is a JSON array whose elements are all objects."""
    parsed = F.from_json(text, "array<map<string,string>>", STRICT_JSON)
    return is_whole_array(text) & parsed.isNotNull() & ~F.exists(parsed, lambda e: e.isNull())
