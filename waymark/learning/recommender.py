"""Suggesting further sites for each itinerary.

The model is a set of ranked lists: the sites visited shortly before or after each site, the most visited
sites of each commune, and the most visited overall. An itinerary adds up the votes of the lists of all its
stops. The highest sums are found exactly without reading long lists whole, by the threshold algorithm of
Fagin, Lotem and Naor (2001): lists are read ever deeper until no unread site can beat the k-th best.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.text import as_column, fill_null
from waymark.operators.columns import union_all
from waymark.operators.lookups import aggregate_per_key
from waymark.operators.ordering import top_per_group, with_position
from waymark.runtime import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Every tenth stop is held out to measure the suggestions.
HOLDOUT_MODULUS = 10

# Two stops are related if they are at most this many places apart.
_COOCCURRENCE_WINDOW = 6

# How much each kind of list counts.
_LIST_WEIGHTS = {"site": 1.0, "commune": 0.5, "all": 2.0}

# Visits that every list is assumed to have elsewhere, so that one seen once is not trusted fully.
_PRIOR_VISITS = 5

# Votes are whole multiples of this, so that their sums don't depend on the order of rows.
_FIXED_POINT_UNIT = 1e-12

# Lists are kept and read in pages of this many entries.
_PAGE_SIZE = 16

# About so many pages are added up by one task.
_PAGES_PER_TASK = 50_000

# The readers of a list are spread over one task for every so many of its visits.
_VISITS_PER_SHARE = 10_000

_LIST_KEY = ["list_id", "list_kind"]
_CANDIDATE_KEY = ["parcours_id", "site_id"]
_VOTE_COLUMNS = ["site_vote", "commune_vote", "overall_vote"]


@dataclass(frozen=True)
class RecommendationResult:
    """The suggestions, and how many held-out stops they and the most-visited baseline contain."""

    rows: DataFrame
    figures: dict[str, int]


def _shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """A join that never broadcasts. These tables pack so well that millions of their rows pass for a small one."""
    return left.join(right.hint("merge"), on, how)


def _list_key_columns(kind: str, list_id: Column | int) -> list[Column]:
    return [
        F.lit(kind).alias("list_kind"),
        F.lit(list_id).cast("long").alias("list_id"),
    ]


def _when_list_kind(kind: str, value: Column | str) -> Column:
    return F.when(F.col("list_kind") == kind, as_column(value))


def _n_pages(n_entries: Column | str) -> Column:
    return F.ceil(as_column(n_entries) / _PAGE_SIZE)


def _build_ranked_lists(stops: DataFrame, sites: DataFrame) -> DataFrame:
    """Each list's sites with their ``list_rank`` and ``vote``, from stops that are numbered in ``recency``."""
    offsets = [
        offset
        for offset in range(-_COOCCURRENCE_WINDOW, _COOCCURRENCE_WINDOW + 1)
        if offset
    ]
    around = stops.withColumn("offset", F.explode(F.lit(offsets))).select(
        "parcours_id",
        (F.col("recency") + F.col("offset")).alias("recency"),
        *_list_key_columns("site", F.col("site_id")),
    )
    related = _shuffle_join(around, stops, ["parcours_id", "recency"]).groupBy(
        *_LIST_KEY, "site_id"
    )
    visits = stops.groupBy("site_id").agg(F.count("*").alias("n_visits"))
    visited = _shuffle_join(sites, visits, "site_id", "left").fillna(0, "n_visits")
    entries = union_all(
        [
            related.agg(F.count("*").alias("n_visits")),
            visited.select(
                *_list_key_columns("commune", F.col("commune_id")),
                "site_id",
                "n_visits",
            ),
            visited.select(*_list_key_columns("all", 0), "site_id", "n_visits"),
        ]
    )
    numbered = with_position(
        entries, [*_LIST_KEY, F.desc("n_visits"), "site_id"], "position"
    )
    sizes = F.sum("n_visits").alias("list_visits"), F.count("*").alias("list_length")
    ranked = _shuffle_join(
        numbered,
        aggregate_per_key(
            numbered, _LIST_KEY, F.min("position").alias("first"), *sizes
        ),
        _LIST_KEY,
    )
    rank = (F.col("position") - F.col("first") + 1).alias("list_rank")
    weight = F.create_map(
        *(F.lit(part) for pair in _LIST_WEIGHTS.items() for part in pair)
    )[F.col("list_kind")]
    vote = F.floor(
        weight
        * F.col("n_visits")
        / (F.col("list_visits") + _PRIOR_VISITS)
        / _FIXED_POINT_UNIT
        + 0.5
    ).alias("vote")
    return materialize(
        ranked.select(*_LIST_KEY, rank, "list_length", "list_visits", "site_id", vote)
    )


def _paginate_lists(lists: DataFrame) -> DataFrame:
    """The lists in pages, each with its ``least_vote``. An entry brings its site's commune and overall votes along."""
    standings = aggregate_per_key(
        lists.filter(F.col("list_kind") != "site"),
        ["site_id"],
        F.max(_when_list_kind("commune", "list_id")).alias("commune_id"),
        fill_null(F.sum(_when_list_kind("commune", "vote")), 0).alias("commune_vote"),
        F.sum(_when_list_kind("all", "vote")).alias("overall_vote"),
    )
    entries = _shuffle_join(lists, standings, "site_id").withColumn(
        "site_vote", fill_null(_when_list_kind("site", "vote"), 0)
    )
    pages = entries.groupBy(*_LIST_KEY, _n_pages("list_rank").alias("page"))
    listed = F.collect_list(F.struct("site_id", "commune_id", *_VOTE_COLUMNS)).alias(
        "entries"
    )
    return materialize(pages.agg(listed, F.min("vote").alias("least_vote")))


def _select_itinerary_lists(stops: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """Each itinerary's lists, how many ``times`` each counts, and ``n_pages`` that hold k sites it lacks."""
    sizes = aggregate_per_key(stops, ["parcours_id"], F.count("*").alias("n_stops"))
    voters = [
        stops.select("parcours_id", *_list_key_columns("site", F.col("site_id"))),
        stops.select("parcours_id", *_list_key_columns("commune", F.col("commune_id"))),
        sizes.select("parcours_id", *_list_key_columns("all", 0)),
    ]
    counted = (
        union_all(voters)
        .groupBy("parcours_id", *_LIST_KEY)
        .agg(F.count("*").alias("times"))
    )
    lengths = lists.filter(F.col("list_rank") == 1).select(
        *_LIST_KEY, "list_length", "list_visits"
    )
    n_pages = _n_pages(
        F.coalesce(_when_list_kind("commune", "times"), "n_stops") + k
    ).alias("n_pages")
    share = F.pmod(
        F.xxhash64("parcours_id"), F.floor(F.col("list_visits") / _VISITS_PER_SHARE) + 1
    ).alias("share")
    consulted = _shuffle_join(
        _shuffle_join(counted, sizes, "parcours_id"), lengths, _LIST_KEY
    )
    return consulted.select(
        "parcours_id", *_LIST_KEY, "times", "list_length", n_pages, share
    )


def _has_more_pages() -> Column:
    return F.col("list_length") > F.col("n_pages") * _PAGE_SIZE


def _read(reading: DataFrame, pages: DataFrame, n_tasks: int) -> DataFrame:
    """The ``entries`` of each page that an itinerary reads. The last of a list bounds the votes of its ``rest``."""
    page = [*_LIST_KEY, "page"]
    reads = reading.withColumn(
        "page", F.explode(F.sequence(F.lit(1), "n_pages"))
    ).repartition(n_tasks, *page, "share")
    copies = _shuffle_join(
        reads.select(*page, "share").distinct(), pages, page
    ).repartition(n_tasks, *page, "share")
    is_cut = _has_more_pages() & (F.col("page") == F.col("n_pages"))
    rest = F.when(is_cut, F.col("times") * F.col("least_vote")).alias("rest")
    return _shuffle_join(reads, copies, [*page, "share"]).select(
        "parcours_id", "list_kind", "times", "entries", rest
    )


def _select_candidates(
    read: DataFrame, stops: DataFrame, k: int, n_tasks: int
) -> DataFrame:
    """The sites that may be among an itinerary's best, with their ``score`` so far, to which ``unread`` may add.

    Only the lists of sites can add to a score. An itinerary ``is_open`` while a site that it has not met could win.
    """
    entry = F.struct(
        "site_id",
        "commune_id",
        *(F.lit(0).cast("long").alias(name) for name in _VOTE_COLUMNS),
    )
    own = stops.select(
        "parcours_id", F.array(entry).alias("entries"), F.lit(True).alias("is_own")
    )
    itinerary = Window.partitionBy("parcours_id")
    unread = fill_null(F.sum(_when_list_kind("site", "rest")).over(itinerary), 0)
    unmet = sum(
        (
            fill_null(F.max(_when_list_kind(kind, "rest")).over(itinerary), 0)
            for kind in ("commune", "all")
        ),
        unread,
    )
    bounded = (
        union_all([read, own])
        .repartition(n_tasks, "parcours_id")
        .withColumns({"unread": unread, "unmet": unmet})
    )
    entries = bounded.select(
        "parcours_id", "times", "is_own", "unread", "unmet", F.inline("entries")
    )
    votes = entries.groupBy(*_CANDIDATE_KEY, "commune_id").agg(
        F.sum(F.col("times") * F.col("site_vote")).alias("site_votes"),
        F.count("is_own").alias("n_own"),
        *(
            F.max(name).alias(name)
            for name in ("commune_vote", "overall_vote", "unread", "unmet")
        ),
    )
    n_in_commune = F.sum("n_own").over(Window.partitionBy("parcours_id", "commune_id"))
    score = (
        F.col("site_votes")
        + n_in_commune * F.col("commune_vote")
        + F.col("overall_vote")
    )
    offers = votes.withColumn("score", score).filter(F.col("n_own") == 0)
    best_first = itinerary.orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    close = offers.withColumn("kth", F.nth_value("score", k).over(best_first)).filter(
        "score + unread >= nvl(kth, 0)"
    )
    return close.select(
        *_CANDIDATE_KEY,
        "score",
        "unread",
        F.expr("(unread > 0 AND unmet >= kth) IS TRUE").alias("is_open"),
    )


def _score_candidates(
    reading: DataFrame, lists: DataFrame, stops: DataFrame, k: int
) -> DataFrame:
    """The full score of every site that may be among an itinerary's best."""
    pages = _paginate_lists(lists)
    n_cores = stops.sparkSession.sparkContext.defaultParallelism
    scores = []
    lookups = []
    while True:
        reading = reading.withColumn(
            "n_pages", F.least("n_pages", _n_pages("list_length"))
        )
        reading, figures = materialize_with_metrics(
            reading, n_reads=fill_null(F.sum("n_pages"), 0)
        )
        log.info("Reading %d pages of the lists", figures["n_reads"])
        n_tasks = max(math.ceil(figures["n_reads"] / _PAGES_PER_TASK), n_cores)
        finalists = _select_candidates(
            _read(reading, pages, n_tasks), stops, k, n_tasks
        )
        finalists, figures = materialize_with_metrics(
            finalists, n_open=F.count_if("is_open")
        )
        closed = finalists.filter(~F.col("is_open"))
        scores.append(closed.select(*_CANDIDATE_KEY, "score"))
        lookups.append(
            _shuffle_join(
                closed.filter("unread > 0"),
                reading.filter(_when_list_kind("site", _has_more_pages())),
                "parcours_id",
            )
        )
        if not figures["n_open"]:
            break
        still_open = finalists.filter("is_open").select("parcours_id").distinct()
        reading, stops = (
            _shuffle_join(rows, still_open, "parcours_id", "left_semi")
            for rows in (reading, stops)
        )
        reading, stops = reading.withColumn(
            "n_pages", F.col("n_pages") * 4
        ), materialize(stops)
    tails = lists.filter(_when_list_kind("site", F.col("list_rank") > _PAGE_SIZE))
    unread = _shuffle_join(union_all(lookups), tails, ["site_id", "list_id"]).filter(
        f"list_rank > n_pages * {_PAGE_SIZE}"
    )
    scores.append(
        unread.select(*_CANDIDATE_KEY, (F.col("times") * F.col("vote")).alias("score"))
    )
    offers = union_all(scores).repartition("parcours_id").groupBy(*_CANDIDATE_KEY)
    return offers.agg(
        (F.sum("score").cast("double") * _FIXED_POINT_UNIT).alias("score")
    )


def _count_baseline_hits(
    held_out: DataFrame, stops: DataFrame, lists: DataFrame, k: int
) -> int:
    """The held-out stops that are among the ``k`` most visited sites which their itinerary lacks."""
    overall = lists.filter(F.col("list_kind") == "all").select("site_id", "list_rank")
    sizes = aggregate_per_key(stops, ["parcours_id"], F.count("*").alias("n_stops"))
    near_top = _shuffle_join(
        _shuffle_join(held_out, overall, "site_id"), sizes, "parcours_id"
    ).filter(f"list_rank <= n_stops + {k}")
    own = (
        _shuffle_join(stops, overall, "site_id")
        .select("parcours_id", F.col("list_rank").alias("own_rank"))
        .distinct()
    )
    pairs = _shuffle_join(
        near_top.groupBy(*_CANDIDATE_KEY, "list_rank").count(), own, "parcours_id"
    )
    places = pairs.groupBy(*_CANDIDATE_KEY, "list_rank", "count").agg(
        F.expr("list_rank - count_if(own_rank < list_rank) AS place"),
        F.expr("bool_or(own_rank = list_rank) AS is_own"),
    )
    return (
        places.filter(~F.col("is_own") & (F.col("place") <= k))
        .agg(fill_null(F.sum("count"), 0))
        .first()[0]
    )


def recommend(
    all_stops: DataFrame, sites: DataFrame, k: int = 10
) -> RecommendationResult:
    """``k`` sites for each itinerary that it doesn't visit yet, learned without the held-out stops."""
    sites = sites.select("site_id", "commune_id")
    known = _shuffle_join(all_stops, sites, "site_id")
    is_held_out = F.col("parcours_site_id") % HOLDOUT_MODULUS == 0
    latest_first = ["parcours_id", F.desc("ordre_visite"), F.desc("parcours_site_id")]
    stops = with_position(known.filter(~is_held_out), latest_first, "recency")
    held_out = known.filter(is_held_out)
    lists = _build_ranked_lists(stops, sites)
    scores = _score_candidates(
        _select_itinerary_lists(stops, lists, k), lists, stops, k
    )
    suggestions = top_per_group(
        scores, ["parcours_id"], [F.desc("score"), "site_id"], k, "suggestion_rank"
    )
    suggestions = materialize(
        suggestions.select("parcours_id", "suggestion_rank", "site_id", "score")
    )
    figures = {
        "model_hits": _shuffle_join(suggestions, held_out, _CANDIDATE_KEY).count(),
        "baseline_hits": _count_baseline_hits(held_out, stops, lists, k),
    }
    return RecommendationResult(suggestions, figures)
