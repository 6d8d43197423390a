"""Secret scanning that links the parts of a credential, using only built-in DataFrame functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are reported on
their own. Weak matches, such as a username, a URL or a random-looking string, are common, and are reported
only when a complementary part appears in the same paragraph or configuration section.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.frames import text_or_empty
from waymark.operators.lookups import aggregate_per_key
from waymark.runtime import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Rule(NamedTuple):
    """A detection rule. ``group`` captures the span and must end the match; spans under ``min_length`` are dropped."""

    kind: str
    role: str
    strong: bool
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_CHAR = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_KEY_CHAR}*?{char_class})" for char_class in ("[0-9]", "[a-z]", "[A-Z]")
)
_HOST = "hostname|host|server|endpoint"
# A scheme such as jdbc:mysql:// never matches across another host keyword, which avoids rescanning the same text.
_SCHEME = rf"(?:[\w+]++(?<!{_HOST}):)++//"

RULES = (
    Rule(
        "assign",
        SECRET,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    Rule("access", IDENTIFIER, True, "AKIA[A-Z0-9]{16,}"),
    Rule("hex", SECRET, True, "[0-9a-f]{24,}"),
    Rule(
        "account",
        IDENTIFIER,
        False,
        rf"(?i)(?:(?:user(?:_?name|_?id)?|login|client_?id|key_?id){_ASSIGNMENT}|://(?=[\w.-]+:[^\s/@]+@))([\w.@-]+)",
        1,
        2,
    ),
    Rule(
        "passphrase",
        SECRET,
        False,
        rf"""(?i)(?:(?:pwd|pass(?:phrase)?|[_-]key){_ASSIGNMENT}|://[\w.-]+:(?=[^\s/@]+@))([^\s"'@;,]+)""",
        1,
        4,
    ),
    Rule(
        "opaque",
        SECRET,
        False,
        rf"(?<![\w+/.-])(?={_KEY_CHAR}{{32}}){_MIXED_CHARS_LOOKAHEAD}{_KEY_CHAR}{{32,}}+=*",
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        False,
        rf"(?i)(?:(?:{_HOST}){_ASSIGNMENT}(?!{_SCHEME})|://(?:[^\s/@]+@)?)([\w.-]*\w(?::\d+)?)",
        1,
        2,
    ),
)
# A scope ends at a blank line or at a heading such as [section].
_SCOPE_END = Rule("", "", False, r"\n[\t\r ]*+(?:\n|\[[^\]\n]++\][\t\r ]*+(?=\n))")


def _key_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return (doc, text), where ``doc`` is a non-null key that distinguishes different texts with the same id."""
    text = text_or_empty(text_col)
    return docs.select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias(
            "doc"
        ),
        text.alias("text"),
    )


def _measure_matches(rule: Rule, rule_index: int, matches: Column) -> Column:
    """Return each match's end offset relative to the previous match's end, its length and its span length."""

    def measure_match(entry: Column) -> Column:
        advance = (F.length(entry.gap) + F.length(entry.match)).alias("advance")
        lengths = F.length(entry.match).alias("match_length"), F.length(
            entry.span
        ).alias("length")
        return F.struct(F.lit(rule_index).alias("rule"), advance, *lengths)

    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    spans = (
        F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
        if rule.group
        else matches
    )
    entries = F.arrays_zip(
        gaps.alias("gap"), matches.alias("match"), spans.alias("span")
    )
    return F.when(F.size(matches) > 0, F.transform(entries, measure_match)).otherwise(
        F.array()
    )


def _find_candidate_spans(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Find all candidate spans and their scopes. The scan emits only lengths; running sums convert them to offsets."""
    rules = [*rules, _SCOPE_END]

    def get_rule_field(field: str) -> Column:
        return F.lit([getattr(rule, field) for rule in rules])[F.col("rule")].alias(
            field
        )

    matches = F.array(
        *(F.regexp_extract_all("text", F.lit(rule.pattern), 0) for rule in rules)
    )
    match_lengths = F.concat(
        *(
            _measure_matches(rule, index, F.col("matches")[index])
            for index, rule in enumerate(rules)
        )
    )
    matches_df = texts.withColumn("matches", matches).select(
        "doc", F.posexplode(match_lengths).alias("order", "match")
    )
    matches_df = (
        matches_df.select("doc", "order", "match.*").distinct().repartition("doc")
    )

    with_end = matches_df.withColumn(
        "end", F.sum("advance").over(Window.partitionBy("doc", "rule").orderBy("order"))
    )
    spans = with_end.filter(F.col("length") >= get_rule_field("min_length")).withColumn(
        "start", F.col("end") - F.col("length")
    )
    is_scope_end = F.col("rule") == len(rules) - 1
    with_scope = spans.withColumn(
        "scope",
        F.count_if(is_scope_end).over(Window.partitionBy("doc").orderBy("start")),
    )
    fields = map(get_rule_field, ("kind", "role", "strong"))
    match_start = (F.col("end") - F.col("match_length")).alias("match_start")
    return with_scope.filter(~is_scope_end).select(
        "doc", "scope", "start", "end", "rule", *fields, match_start
    )


def _select_reportable_spans(spans: DataFrame) -> DataFrame:
    """Keep strong spans and linked weak spans, listing their complementary roles in ``linked``.

    Overlapping spans are not linked. A role's minimum end and maximum start in a scope show whether any of its spans
    lies entirely before or after a given span, so each span joins to one row per role, avoiding a pairwise self-join.
    """
    bounds = F.min("end").alias("first_end"), F.max("start").alias("last_start")
    candidates = spans.alias("part")
    role_bounds = aggregate_per_key(spans, ["doc", "scope", "role"], *bounds).alias(
        "other"
    )
    join_condition = F.expr(
        "part.doc = other.doc AND part.scope = other.scope"
        f" AND (part.role = '{SECRET}') != (other.role = '{SECRET}')"
        " AND (other.first_end <= part.start OR other.last_start >= part.end)"
    )
    joined = candidates.join(role_bounds, join_condition, "left").select(
        "part.*", F.col("other.role").alias("partner")
    )
    linked = joined.groupBy(*spans.columns).agg(
        F.sort_array(F.collect_set("partner")).alias("linked")
    )
    reported = linked.filter(F.col("strong") | (F.size("linked") > 0))
    # Drop weak spans that duplicate a span reported by an earlier rule.
    first_rule = F.min("rule").over(Window.partitionBy("doc", "start", "end"))
    return reported.withColumn("first_rule", first_rule).filter(
        "strong OR rule = first_rule"
    )


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return (id, spans) for every row. Each span is (start, rule, end, kind, role, strong, linked, match_start).

    Spans are sorted by those fields. The value begins at ``start``; the full match, including a label such as
    ``token=``, begins at ``match_start``. Offsets are in code points and end-exclusive. Each rule finds leftmost,
    non-overlapping matches over the whole text. Strong spans are always reported. A weak secret requires an
    identifier or endpoint in the same paragraph or section; a weak identifier or endpoint requires a secret there.

    Null or empty text has no spans. Duplicate rows each get the same spans, and a null id is treated like any
    other. Other columns are ignored. Text is never shuffled or persisted, so neither are secrets. Empty input
    produces empty output.
    """
    texts = _key_documents(docs, id_col, text_col)
    span = F.struct(
        "start", "rule", "end", "kind", "role", "strong", "linked", "match_start"
    )
    reported = _select_reportable_spans(
        materialize(_find_candidate_spans(texts, rules))
    )
    spans = reported.groupBy("doc").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    joined = texts.select("doc").join(spans, "doc", "left")
    return joined.select(
        F.col("doc.id").alias(id_col), F.coalesce("spans", F.array()).alias("spans")
    )
