"""Find record boundaries in delimited files with multiline quoted fields, using multiple tasks per file.

A line break ends a record unless it is inside quotes, which depends on all preceding text in the file. However,
a line can only preserve the quote parity, flip it, or reset it to open or closed (a quote inside an unquoted
field does not open a quoted one). These transitions compose, so each file block is evaluated independently for
both possible starting parities. A prefix scan over the blocks then determines each block's actual starting parity.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from waymark.operators.columns import union_all
from waymark.runtime import materialize

# A record takes the position of its last line.
LINE_POSITION_COLUMNS = ["file", "block", "line"]
_BLOCK_KEY = LINE_POSITION_COLUMNS[:2]
# Quote parity after a line or block (1 = inside quotes), for a starting parity of 0 and 1 respectively.
_QUOTE_TRANSITION_COLUMNS = ["from_closed", "from_open"]


def read_lines(spark: SparkSession, path: str, line_break: str) -> DataFrame:
    """Read each line's ``LINE_POSITION_COLUMNS`` and ``text``. Line numbers only define order within a block."""
    lines = spark.read.text(path, lineSep=line_break)
    position_columns = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return lines.select(*position_columns, "value").toDF(*LINE_POSITION_COLUMNS, "text")


def _quote_transitions(separator: str) -> dict[str, Column]:
    escaped_sep = re.escape(separator)
    text = F.col("text")
    quoted = '(?:[^"]++|"")*+'
    unquoted = f"[^{escaped_sep}]*+"
    open_quote_pattern = (
        rf'(?:(?:"{quoted}"|(?!")){unquoted}{escaped_sep})*+"{quoted}\z'
    )
    from_closed = text.contains('"') & text.rlike(rf"\A{open_quote_pattern}")
    from_open = ~text.contains('"') | text.rlike(
        rf'\A{quoted}(?:\z|"{unquoted}{escaped_sep}{open_quote_pattern})'
    )
    return {"from_closed": from_closed.cast("int"), "from_open": from_open.cast("int")}


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _accumulate_quote_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute each row's cumulative quote transition from the last parity reset and the number of flips since."""
    from_closed, from_open = map(F.col, _QUOTE_TRANSITION_COLUMNS)
    flips_df = df.withColumn(
        "n_flips", F.count_if(from_closed > from_open).over(_cumulative_window(window))
    )
    last_reset = F.last(
        F.when(from_closed == from_open, from_closed + F.col("n_flips")),
        ignorenulls=True,
    )
    flips_df = flips_df.withColumn(
        "forced", last_reset.over(_cumulative_window(window))
    )
    parities = {
        name: (F.coalesce("forced", F.lit(start_parity)) + F.col("n_flips")) % 2
        for start_parity, name in enumerate(_QUOTE_TRANSITION_COLUMNS)
    }
    return flips_df.withColumns(parities).drop("n_flips", "forced")


def _select_by_start_parity(suffix: str = "") -> Column:
    """Select the ``from_open`` or ``from_closed`` variant of a column based on the block's starting parity."""
    return F.when(F.col("starts_open"), F.col(f"from_open{suffix}")).otherwise(
        F.col(f"from_closed{suffix}")
    )


def _end_in_block() -> Column:
    return F.when(
        _select_by_start_parity("_end").isNotNull(),
        F.struct("block", _select_by_start_parity("_end").alias("line")),
    )


def _resolve_block_boundaries(lines: DataFrame) -> DataFrame:
    """Return each block's starting parity (``starts_open``) and the first record end after the block (``later_end``)."""
    transitions = (
        F.max_by(name, "line").alias(name) for name in _QUOTE_TRANSITION_COLUMNS
    )
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        *transitions,
        *(
            F.min(f"{name}_end").alias(f"{name}_end")
            for name in _QUOTE_TRANSITION_COLUMNS
        ),
    )
    asc_window, desc_window = (
        Window.partitionBy("file").orderBy(order("block")) for order in (F.asc, F.desc)
    )
    blocks = _accumulate_quote_transitions(blocks, asc_window).withColumn(
        "starts_open", F.lag("from_closed", 1, 0).over(asc_window) == 1
    )
    later_end = F.last(_end_in_block(), ignorenulls=True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks.select(*_BLOCK_KEY, "starts_open", later_end.alias("later_end"))


def join_quoted_lines(lines: DataFrame, separator: str, line_break: str) -> DataFrame:
    """Assemble ``read_lines`` output into records with ``LINE_POSITION_COLUMNS``, ``text`` and ``is_closed``.

    After an unclosed quote, the file's remaining lines are returned individually with ``is_closed`` set to false.
    """
    asc_window, desc_window = (
        Window.partitionBy(*_BLOCK_KEY).orderBy(order("line"))
        for order in (F.asc, F.desc)
    )
    record_ends = {
        f"{name}_end": F.min(F.when(F.col(name) == 0, F.col("line"))).over(
            _cumulative_window(desc_window)
        )
        for name in _QUOTE_TRANSITION_COLUMNS
    }
    lines = materialize(
        _accumulate_quote_transitions(
            lines.withColumns(_quote_transitions(separator)), asc_window
        ).withColumns(record_ends)
    )
    lines = lines.join(materialize(_resolve_block_boundaries(lines)), _BLOCK_KEY)

    continued_lines = lines.filter(_select_by_start_parity() == 1).withColumn(
        "end", F.coalesce(_end_in_block(), "later_end")
    )
    fragments = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    record_prefixes = (
        continued_lines.dropna(subset="end")
        .groupBy("file", "end")
        .agg(fragments.alias("pieces"))
    )
    record_prefixes = materialize(
        record_prefixes.select("file", "end.*", F.col("pieces.text").alias("beginning"))
    )
    closed_df = lines.filter(_select_by_start_parity() == 0).join(
        record_prefixes, LINE_POSITION_COLUMNS, "left"
    )
    closed_df = closed_df.select(
        *LINE_POSITION_COLUMNS,
        F.concat_ws(line_break, "beginning", "text").alias("text"),
    )
    unclosed_df = continued_lines.filter(F.col("end").isNull()).select(
        *LINE_POSITION_COLUMNS, "text"
    )
    return union_all(
        [
            closed_df.withColumn("is_closed", F.lit(True)),
            unclosed_df.withColumn("is_closed", F.lit(False)),
        ]
    )
