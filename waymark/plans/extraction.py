"""Extraction: from delivered lines, landed responses and staging tables to plain rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructType

from waymark.functions import envelopes
from waymark.functions.markup import list_item_texts
from waymark.functions.parsing import parse_number
from waymark.functions.records import field_value, split_raw_fields
from waymark.functions.text import fill_null, split_once
from waymark.operators.columns import empty_rows, union_all
from waymark.operators.lookups import semi_join
from waymark.operators.maintenance import first_true_condition
from waymark.operators.ordering import with_position
from waymark.schemas import INT, LONG, STRING, struct_of
from waymark.sources.delimited import ACTIVITY_LAYOUT, BYTE_ORDER_MARK

ACTIVITY_COLUMNS = list(ACTIVITY_LAYOUT.headers)

# A delivered record is the sender's own key, the ten activity columns and a web address.
FIELDS_PER_RECORD = 12

LABEL_ITEMS = struct_of(
    fetch_id=LONG, item_pos=INT, code_insee=STRING, nom_commune=STRING
)
NAME_PAIRS = struct_of(
    fetch_id=LONG, pair_pos=INT, nom=STRING, nom_breton=STRING, n_pairs=INT
)
GAZETTEER_EXTRACT = struct_of(
    code_insee=STRING,
    nom_commune=STRING,
    code_department=STRING,
    nom_department=STRING,
    sort_pos=LONG,
)

_KEY_USAGE_SCHEMA = struct_of(
    field=STRING, json_type=STRING, n_present=LONG, n_absent=LONG
)
_JSON_TYPES = {
    NumericType: "number",
    BooleanType: "boolean",
    ArrayType: "array",
    StructType: "object",
}


def key_usage(documents: DataFrame) -> DataFrame:
    """Per key of a scanned collection: its JSON type, and how many documents have and lack it."""
    if not documents.columns:
        return empty_rows(documents.sparkSession, _KEY_USAGE_SCHEMA)
    usage = []
    for field in documents.schema:
        kinds = [
            name
            for kind, name in _JSON_TYPES.items()
            if isinstance(field.dataType, kind)
        ]
        n_present = F.count(f"`{field.name}`")
        usage.append(
            F.struct(
                F.lit(field.name),
                F.lit((*kinds, "string")[0]),
                n_present,
                F.count("*") - n_present,
            )
        )
    return (
        documents.agg(F.array(*usage).alias("keys"))
        .select(F.inline("keys"))
        .toDF(*_KEY_USAGE_SCHEMA.names)
    )


def serialize_nested_columns(documents: DataFrame) -> DataFrame:
    """The documents with nested values as JSON text, which is how CSV can hold them."""
    nested = [
        field.name
        for field in documents.schema
        if isinstance(field.dataType, ArrayType | StructType)
    ]
    return documents.withColumns({name: F.to_json(f"`{name}`") for name in nested})


def split_lines(lines: DataFrame) -> DataFrame:
    """Add each line's raw ``fields`` and its ``shape``: header, empty, padded, complete or quarantined."""
    n_fields = F.size("fields")
    shape = first_true_condition(
        {
            "header": F.col("line_no") == 0,
            "empty": F.col("line_text") == "",
            "padded": n_fields < FIELDS_PER_RECORD,
            "complete": n_fields == FIELDS_PER_RECORD,
        },
        otherwise="quarantined",
    )
    # Behind a generator, the split is not repeated in every filter on its result.
    fields = F.explode(
        F.array(split_raw_fields("line_text", ACTIVITY_LAYOUT.separator))
    )
    return lines.withColumn("fields", fields).withColumn("shape", shape)


def activity_records(split: DataFrame) -> DataFrame:
    """The kept records of ``split_lines`` with their file and line id. Short records end in nulls."""
    values = {
        name: field_value(F.get("fields", index))
        for index, name in enumerate(ACTIVITY_COLUMNS, 1)
    }
    records = split.filter(F.col("shape").isin("padded", "complete")).withColumns(
        values
    )
    typed = records.withColumns(
        {name: parse_number(name) for name in ("latitude", "longitude")}
    )
    return typed.select("file_name", "line_id", *ACTIVITY_COLUMNS)


def quarantined_lines(split: DataFrame) -> DataFrame:
    too_long = split.filter(F.col("shape") == "quarantined")
    return too_long.select(
        "line_id",
        "file_name",
        "line_no",
        "line_text",
        F.lit("too_many_fields").alias("reason"),
    )


def deficient_headers(lines: DataFrame) -> DataFrame:
    """The files whose header lacks needed columns, with those columns."""
    text = F.ltrim("line_text", F.lit(BYTE_ORDER_MARK))
    found = F.transform(split_raw_fields(text, ACTIVITY_LAYOUT.separator), field_value)
    missing = F.array_except(F.lit(list(ACTIVITY_LAYOUT.headers.values())), found)
    headers = lines.filter(F.col("line_no") == 0).select(
        "file_name", missing.alias("missing_columns")
    )
    return headers.filter(F.size("missing_columns") > 0).withColumn(
        "reason", F.lit("missing_columns")
    )


def _has_successful_response() -> Column:
    return (F.col("http_status") == 200) & (F.col("body") != "")


def fetch_failure_reason() -> Column:
    """Why a fetch can't be used, or null if it can."""
    is_json_object = envelopes.is_object(envelopes.parse_json_document("body"))
    return first_true_condition(
        {
            "no_answer": F.col("http_status").isNull(),
            "http_error": F.col("http_status") != 200,
            "empty_body": fill_null("body", "") == "",
            "malformed_json": (F.col("feed") == "labels") & ~is_json_object,
        }
    )


def failed_fetches(fetches: DataFrame, feed: str) -> DataFrame:
    assessed = fetches.filter(F.col("feed") == feed).withColumn(
        "reason", fetch_failure_reason()
    )
    return assessed.filter(F.col("reason").isNotNull()).drop("feed", "body")


def _label_responses(fetches: DataFrame) -> DataFrame:
    """The usable label fetches, each with its list of ``items``."""
    answers = fetches.filter((F.col("feed") == "labels") & _has_successful_response())
    parsed = answers.withColumn(
        "response", F.explode(F.array(envelopes.parse_json_document("body")))
    )
    responses = parsed.filter(envelopes.is_object(F.col("response")))
    return responses.withColumn(
        "items", envelopes.get_envelope_items(F.col("response"))
    )


def label_items(fetches: DataFrame) -> DataFrame:
    """One row per commune that a usable label response lists, in either of the service's two layouts."""
    items = _label_responses(fetches).select(
        "fetch_id", F.posexplode_outer("items").alias("item_pos", "item")
    )
    objects = items.filter(envelopes.is_object(F.col("item")))
    return objects.withColumn("item", envelopes.get_item_fields(F.col("item"))).select(
        "fetch_id",
        "item_pos",
        envelopes.get_member_text(F.col("item"), "code_insee").alias("code_insee"),
        envelopes.get_member_text(F.col("item"), "nom").alias("nom_commune"),
    )


def label_listings(fetches: DataFrame) -> DataFrame:
    """One row per usable label response with ``codes``: the distinct non-empty codes it lists, if any."""
    objects = F.filter("items", envelopes.is_object)
    codes = F.transform(
        objects,
        lambda item: envelopes.get_member_text(
            envelopes.get_item_fields(item), "code_insee"
        ),
    )
    listed = F.coalesce(
        F.array_distinct(F.filter(codes, lambda code: code != "")), F.array()
    )
    return _label_responses(fetches).select(
        "url", "fetch_id", "fetched_at", listed.alias("codes")
    )


def name_pairs(fetches: DataFrame) -> DataFrame:
    """One row per ``name : Breton name`` item of a translation page, with the page's number of pairs."""
    pages = fetches.filter(
        (F.col("feed") == "translations") & _has_successful_response()
    )
    items = F.filter(list_item_texts("body"), lambda text: text.contains(":"))
    counted = pages.select("fetch_id", items.alias("items")).withColumn(
        "n_pairs", F.size("items")
    )
    # A plain explode would first parse each page in a filter, to see whether it has items.
    listed = counted.select(
        "fetch_id", "n_pairs", F.posexplode_outer("items").alias("pair_pos", "item")
    )
    name, breton_name = split_once("item", ":")
    return listed.filter(F.col("pair_pos").isNotNull()).select(
        "fetch_id",
        "pair_pos",
        F.trim(name).alias("nom"),
        F.trim(breton_name).alias("nom_breton"),
        "n_pairs",
    )


def sorted_gazetteer(communes: DataFrame, departments: DataFrame) -> DataFrame:
    """The staged communes with their department, numbered in ``sort_pos`` by department and then by name."""
    joined = communes.join(departments, "department_id")
    numbered = with_position(
        joined, ["department_id", "nom_commune", "commune_id"], "sort_pos"
    )
    return numbered.select(*GAZETTEER_EXTRACT.names)


def choose_fetches(fetches: DataFrame) -> DataFrame:
    """Per feed and address, its latest usable fetch, and ``used``: live, snapshot or empty."""
    fetch = F.struct("fetched_at", "fetch_id")
    assessed = fetches.select(
        "feed",
        "url",
        fetch.alias("fetch"),
        fetch_failure_reason().isNull().alias("is_usable"),
    )
    sources = assessed.groupBy("feed", "url").agg(
        F.max("fetch").alias("latest"),
        F.max(F.when(F.col("is_usable"), F.col("fetch"))).alias("chosen"),
    )
    used = first_true_condition(
        {"empty": F.col("chosen").isNull(), "live": F.col("chosen") == F.col("latest")},
        otherwise="snapshot",
    )
    return sources.select(
        "feed", "url", used.alias("used"), "chosen.fetch_id", "chosen.fetched_at"
    )


def current_extract(
    fetches: DataFrame, choices: DataFrame, feed: str, previous: DataFrame | None
) -> DataFrame:
    """The rows of each address's chosen fetch. An address without one keeps its ``previous`` rows."""
    chosen = choices.filter(
        (F.col("feed") == feed) & F.col("fetch_id").isNotNull()
    ).select("url", "fetch_id")
    extract = label_items if feed == "labels" else name_pairs
    fresh = chosen.join(
        extract(semi_join(fetches, "fetch_id", chosen.select("fetch_id"))), "fetch_id"
    )
    return (
        fresh
        if previous is None
        else union_all([fresh, previous.join(chosen, "url", "left_anti")])
    )
