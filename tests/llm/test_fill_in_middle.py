import hashlib
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows, create_df
from tests.llm.corpus import assert_extras_unchanged, create_documents_df, prose
from waymark.llm import fill_in_middle as infill

SENTINELS = infill.InfillingConfig().sentinels


def rearrange_by_slicing(text, form, middle_start, middle_end, sentinels=SENTINELS):
    prefix, middle, suffix = map(
        str.__add__,
        sentinels,
        (text[:middle_start], text[middle_start:middle_end], text[middle_end:]),
    )
    return {
        "plain": text,
        "psm": prefix + suffix + middle,
        "spm": suffix + prefix + middle,
    }[form]


def reference_fill_in_middle(doc_id, text):
    digest, text = (
        hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
        text or "",
    )
    draws = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if (
        not text
        or any(sentinel in text for sentinel in SENTINELS)
        or draws[2] % 100 >= 90
    ):
        return len(text), "plain", None, None, text
    middle_start, middle_end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    form = "spm" if draws[3] % 100 < 20 else "psm"
    return (
        len(text),
        form,
        middle_start,
        middle_end - middle_start,
        rearrange_by_slicing(text, form, middle_start, middle_end),
    )


@st.composite
def cut_texts(draw):
    text = draw(
        st.text("a<>Pé€😀\0", max_size=12).filter(lambda text: "<P>" not in text)
    )
    split_points = sorted(draw(st.integers(0, len(text))) for _ in range(2))
    return text, draw(st.sampled_from(["plain", "psm", "spm"])), *split_points


@settings(deadline=None, max_examples=300)
@given(
    st.lists(cut_texts()),
    st.integers(1, 40),
    st.sampled_from([SENTINELS, ("[prefix]", "§", "{s}")]),
)
def test_scatter_matches_slicing_and_round_trips_through_gather(
    rows, window_bytes, sentinels
):
    texts, forms = (
        pa.array(["padding", *(row[index] for row in rows)]).slice(1)
        for index in (0, 1)
    )
    with patch.object(infill, "WINDOW_BYTES", window_bytes):
        outputs = infill.scatter(
            texts,
            forms,
            np.array([row[2:] for row in rows], int).reshape(-1, 2),
            sentinels,
        )
        assert outputs.to_pylist() == [
            rearrange_by_slicing(*row, sentinels) for row in rows
        ]
        assert infill.gather(outputs, forms, sentinels) == texts


def test_fill_in_middle_round_trips_edge_case_rows(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        "x",
        "😀",
        "<S",
        "a <M> b",
        "<P>",
        "é😀 " * 400_000,
        *(prose(rng, 9) for _ in range(200)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        (2**62, "<<S<M"),
    ]
    result_df = infill.fill_in_middle(create_documents_df(spark, rows))
    restored_col = infill.restore_text("infilled.output", "infilled.form")
    assert_rows(
        result_df.select("doc_id", "infilled", restored_col),
        [(row[0], reference_fill_in_middle(*row), row[1] or "") for row in rows],
    )
    assert {reference_fill_in_middle(*row)[1] for row in rows} == {
        "plain",
        "psm",
        "spm",
    }
    assert_extras_unchanged(result_df)
    assert (
        infill.fill_in_middle(
            create_documents_df(spark, []), result_col="row"
        ).collect()
        == []
    )


def test_restore_text_returns_null_for_malformed_output(spark):
    # The first five rows are intentionally malformed.
    rows = [
        (None, "plain"),
        ("a", None),
        ("a", "psm"),
        ("<P>a<S>c<M>b", "spm"),
        ("x<P><S><M>", "psm"),
    ]
    outputs_df = create_df(
        spark, "output string, form string", [*rows, ("<S>c<P>a<M>b", "spm")]
    ).coalesce(1)
    assert_rows(
        outputs_df.select(infill.restore_text("output", "form")),
        [(None,)] * 5 + [("abc",)],
    )


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<S>"), ("|P|", "<M>", "<S>"), ("", "<M>", "<S>")]
)
def test_config_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        infill.InfillingConfig(sentinels=sentinels)
