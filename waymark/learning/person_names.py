"""Person name detection based on word statistics rather than capitalization.

Training examples come from manually annotated texts and from the feeds themselves, where a name follows a
cue such as "chez". Each word's probability of being a given name or a surname is estimated as the fraction of
its occurrences in that role. Estimates for rare words are smoothed toward those of words with the same suffix.
A name is a likely given name, optional particles such as "Le", and a likely surname. This also detects names
without a cue, in any letter case, and avoids false positives such as "Grand Aquarium" and "pierre de taille".
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.privacy import names_a_person
from waymark.functions.text import contains_any, fill_null
from waymark.operators.columns import union_all
from waymark.operators.lookups import aggregate_per_key
from waymark.runtime import materialize, materialize_with_metrics

# Lowercase phrases that precede a person's full name.
CUES = (
    "chez",
    "accueil par",
    "guidé par",
    "animé par",
    "tenu par",
    "monsieur",
    "madame",
    "mme",
)

# Lowercase words that may appear between a given name and a surname.
PARTICLES = ("ar", "de", "der", "des", "du", "la", "le", "van", "von")

# The texts of every fifth row are held out to measure precision and recall.
TEST_SPLIT_MODULUS = 5

_SUFFIX_LENGTH = 2

# Weight of the suffix prior, as an equivalent number of word occurrences.
_PSEUDOCOUNT = 1.0

_WORD = r"\p{L}[\p{L}\p{M}'’-]*+"
_PARTICLES = rf"(?:(?i:{'|'.join(PARTICLES)}) )*+"


@dataclass(frozen=True)
class DetectionResult:
    """Detected names per text, with metrics comparing them to the annotations and the capitalization rule."""

    rows: DataFrame
    figures: dict[str, float | int | None]


def _normalize_whitespace(text: Column | str) -> Column:
    return F.regexp_replace(text, r"[\h\v]+", " ")


def _tokenize(texts_df: DataFrame, cues: Sequence[str]) -> DataFrame:
    """Split texts on whitespace into ``tokens`` and add ``examples``: annotated names, or cue matches if unannotated."""
    # Only capitalized words count after a cue: "chez le boulanger" contains no name.
    capitalized_word = rf"(?=\p{{Lu}}){_WORD}"
    cue_pattern = rf"(?U)\b(?i:{'|'.join(map(re.escape, cues))}) ({capitalized_word} {_PARTICLES}{capitalized_word})"
    cue_matches = F.when(
        contains_any("lowered", cues),
        F.regexp_extract_all(_normalize_whitespace("text"), F.lit(cue_pattern), 1),
    )
    tokenized_df = texts_df.withColumns(
        {
            "tokens": F.split("text", r"[\h\v]+"),
            "lowered": F.lower("text"),
            "marked": F.transform("marked", _normalize_whitespace),
        }
    )
    return tokenized_df.withColumn("examples", F.coalesce("marked", cue_matches)).drop(
        "text", "lowered"
    )


def _extract_last_word(token_col: str) -> Column:
    return F.regexp_extract(token_col, rf"(?<!\p{{L}}){_WORD}\z", 0)


def _count_tokens(tokenized_df: DataFrame, is_train: Column) -> DataFrame:
    """Count each token's occurrences in the training set: overall, and as the first or last token of an example."""
    tokens_by_count_col = {
        "n_uses": F.col("tokens"),
        "n_given": F.transform(
            "examples", lambda name: F.substring_index(name, " ", 1)
        ),
        "n_surname": F.transform(
            "examples", lambda name: F.substring_index(name, " ", -1)
        ),
    }
    count_dfs = (
        tokenized_df.withColumn("token", F.explode_outer(tokens))
        .groupBy("token")
        .agg(F.count_if(is_train).alias(count_col))
        for count_col, tokens in tokens_by_count_col.items()
    )
    return materialize(union_all(count_dfs))


def _compute_word_priors(
    counts_df: DataFrame, word: Column, hits: Column, occurrences: Column
) -> DataFrame:
    """Return (word, hits, uses, prior), where the prior is the smoothed mean hit rate of words with the same suffix."""
    word_counts = counts_df.groupBy(F.lower(word).alias("word"))
    word_counts = word_counts.agg(
        fill_null(F.sum(hits), 0).alias("hits"),
        fill_null(F.sum(occurrences), 0).alias("uses"),
    )
    word_counts = word_counts.filter(F.col("word") != "").withColumns(
        {
            "uses": F.greatest("uses", "hits"),
            "ending": F.right("word", F.lit(_SUFFIX_LENGTH)),
        }
    )
    hit_rate = F.try_divide("hits", "uses")
    priors_df = aggregate_per_key(
        word_counts,
        ["ending"],
        fill_null(F.sum(hit_rate) / (F.count(hit_rate) + 1), 0.0).alias("prior"),
    )
    return word_counts.join(priors_df, "ending").drop("ending")


def _smoothed_probability(prior: Column) -> Column:
    return (fill_null("hits", 0) + _PSEUDOCOUNT * prior) / (
        fill_null("uses", 0) + _PSEUDOCOUNT
    )


def _find_mentions(
    tokenized_df: DataFrame, key_cols: list[str], is_train: Column, threshold: float
) -> DataFrame:
    """Return the key columns, name and probability (``chance``) of each likely given name followed by a likely surname."""
    counts_df = _count_tokens(tokenized_df, is_train)
    given_names_df = _compute_word_priors(
        counts_df, _extract_last_word("token"), F.col("n_given"), F.col("n_uses")
    )
    given_names_df = given_names_df.select(
        "word", _smoothed_probability(F.col("prior")).alias("given_chance")
    ).filter(F.col("given_chance") >= threshold)
    tokens_df = counts_df.dropna(subset="n_uses").withColumn(
        "word", F.lower(_extract_last_word("token"))
    )
    given_names_df = materialize(
        tokens_df.join(given_names_df, "word").select("token", "given_chance")
    )

    # Surnames are often place names too, so only lowercase occurrences count as negative evidence.
    first_word = F.regexp_extract("token", _WORD, 0)
    n_lowercase = F.when(first_word == F.lower(first_word), F.col("n_uses"))
    surnames_df = _compute_word_priors(
        counts_df, first_word, F.col("n_surname"), F.coalesce(n_lowercase, "n_surname")
    )

    next_tokens = (
        F.slice("tokens", start, F.size("tokens")).alias(f"next_{start}")
        for start in (2, 3, 4)
    )
    ngrams_df = tokenized_df.select(
        *key_cols,
        F.inline_outer(F.arrays_zip(F.col("tokens").alias("token"), *next_tokens)),
    )
    full_surname = F.regexp_substr(
        F.concat_ws(" ", *ngrams_df.columns[-3:]), F.lit(rf"\A{_PARTICLES}{_WORD}")
    )
    last_word = F.substring_index("rest", " ", -1)
    candidates_df = (
        ngrams_df.join(given_names_df, "token")
        .withColumn("rest", full_surname)
        .withColumn("word", F.lower(last_word))
    )
    candidates_df = candidates_df.filter(~F.col("word").isin(*PARTICLES)).join(
        surnames_df, "word", "left"
    )
    surname_prob = _smoothed_probability(
        F.when(last_word.rlike(r"\A\p{Lu}.*\p{Ll}"), 1.0).otherwise(
            fill_null("prior", 0.0)
        )
    )
    full_name = F.concat(_extract_last_word("token"), F.lit(" "), "rest").alias("name")
    return candidates_df.filter(surname_prob >= threshold).select(
        *key_cols, full_name, F.least("given_chance", surname_prob).alias("chance")
    )


def detect_names(
    texts_df: DataFrame, cues: Sequence[str] = CUES, threshold: float = 0.2
) -> DetectionResult:
    """Detect person names in (origin, row_pos, field, text, marked) rows.

    ``marked`` holds the manually annotated names and is null for unannotated texts. Returns one row per text
    with ``person_names``, the highest name probability as ``person_score``, and the result of the capitalization
    rule as ``rule_matches``. The threshold is low because false negatives cost more than false positives.
    """
    key_cols = ["origin", "row_pos", "field"]
    is_test = F.col("row_pos") % TEST_SPLIT_MODULUS == 0
    tokenized_df = _tokenize(
        texts_df.withColumn("rule_matches", names_a_person("text")), cues
    )
    grouped_mentions = _find_mentions(
        tokenized_df, key_cols, ~is_test, threshold
    ).groupBy(*key_cols)
    detections_df = grouped_mentions.agg(
        F.sort_array(F.collect_set("name")).alias("person_names"),
        F.max("chance").alias("person_score"),
    )
    predictions_df = tokenized_df.select(*key_cols, "marked", "rule_matches").join(
        detections_df, key_cols, "left"
    )
    predictions_df = predictions_df.withColumns(
        {
            "has_person": F.col("person_score").isNotNull(),
            "person_score": fill_null("person_score", 0.0),
            "person_names": F.coalesce("person_names", F.array()),
        }
    )

    def count_held_out_names(names: Column) -> Column:
        return F.sum(F.when(is_test & F.col("marked").isNotNull(), F.array_size(names)))

    n_true_positives = count_held_out_names(F.array_intersect("marked", "person_names"))
    has_person = F.col("has_person")
    rule_matches = F.col("rule_matches")
    materialized_df, metrics = materialize_with_metrics(
        predictions_df,
        held_out_precision=F.try_divide(
            n_true_positives, count_held_out_names(F.col("person_names"))
        ),
        held_out_recall=F.try_divide(
            n_true_positives, count_held_out_names(F.array_distinct("marked"))
        ),
        n_found_by_both=F.count_if(has_person & rule_matches),
        n_missed_by_rule=F.count_if(has_person & ~rule_matches),
        n_masked_needlessly=F.count_if(~has_person & rule_matches),
    )
    return DetectionResult(
        materialized_df.select(
            *key_cols, "has_person", "person_score", "person_names", "rule_matches"
        ),
        metrics,
    )
