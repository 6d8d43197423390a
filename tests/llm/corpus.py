"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "size",
    "site",
    "page",
    "line",
    "unit",
    "count",
    "rank",
    "copies",
    "terms",
    "doc",
    "a.b",
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text, source) DataFrame plus ``CONFLICTING_COLUMNS``, each filled with its own name."""
    return create_df(spark, DOCUMENT_SCHEMA, rows).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_extras_unchanged(df: DataFrame) -> None:
    distinct_rows = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert [list(row) for row in distinct_rows] == [CONFLICTING_COLUMNS]


@contextmanager
def native_only(spark: SparkSession) -> Iterator[None]:
    """Assert that no query in the block uses a Python UDF, Cartesian product or nested loop join.

    This includes queries that materialize intermediate tables.
    """

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    prior_executions = iter_executions_newest_first()
    baseline_id = (
        prior_executions.next().executionId() if prior_executions.hasNext() else -1
    )
    yield
    executions = iter_executions_newest_first()
    plans = []
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > baseline_id
    ):
        plans.append(execution.physicalPlanDescription())
    assert plans and not any(
        re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)
        for plan in plans
    )


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    syllables = ["ka", "lo", "mi", "tré", "su", "ven", "or", "pa", "ni", "zö"]
    return [
        "".join(syllables[int(d)] for d in str(int(vocab_size ** rng.random())))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new tokens."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"new{rng.getrandbits(40)}"
    return " ".join(tokens)
