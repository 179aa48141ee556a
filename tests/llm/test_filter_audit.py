"""Compare the filter audit with brute-force application of the filters in every order. Texts and labels are synthetic."""

import re
from collections import Counter
from itertools import permutations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from radiofleet.llm.columns import WORD_PATTERN
from radiofleet.llm.filter_audit import (
    audit_filters,
    standard_rules,
    count_subset_survivors,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

FILTERS = ("short", "repetitive", "shouting", "symbols", "copy")


def get_failed_filters(doc_id, text, rows):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    failure_flags = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        any(symbol in text for symbol in "#$%&*|"),
        any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    )
    return {name for name, failed in zip(FILTERS, failure_flags) if failed}


def brute_force_filter_audit(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    filter_results = [
        (lang or "", doc_id, get_failed_filters(doc_id, text, rows))
        for doc_id, text, lang in rows
    ]
    steps, shapley = [], Counter()
    for group, order in product(
        {group for group, _, _ in filter_results}, permutations(FILTERS)
    ):
        remaining = group_docs = [
            (doc_id, failures)
            for doc_group, doc_id, failures in filter_results
            if doc_group == group
        ]
        for step, name in enumerate(order, 1):
            removed = [doc_id for doc_id, failures in remaining if name in failures]
            remaining = [
                (doc_id, failures)
                for doc_id, failures in remaining
                if name not in failures
            ]
            n_redundant = sum(
                name in failures and not failures.isdisjoint(order[: step - 1])
                for _, failures in group_docs
            )
            counts = (
                len(remaining),
                len(removed),
                n_redundant,
                sum(failures == {name} for _, failures in group_docs),
            )
            removed_per_label = (
                sum(doc_id in labelled_ids for doc_id in removed)
                for labelled_ids in (good_ids, toxic_ids)
            )
            steps.append(
                (group, ",".join(order), step, *counts, *removed_per_label, name)
            )
            shapley[group, name] += len(removed)
    return [(*step[:-1], shapley[step[0], step[-1]], step[-1]) for step in steps]


@pytest.mark.parametrize("n_filters", [1, 2, 5, 7])
def test_subset_survivor_counts_match_brute_force(n_filters):
    masks = np.arange(1 << n_filters)
    mask_counts = np.random.default_rng(0).integers(0, 10**12, (3, len(masks), 2))
    expected = np.stack(
        [mask_counts[:, masks & subset == 0].sum(axis=1) for subset in masks], axis=1
    )
    assert (count_subset_survivors(mask_counts) == expected).all()


def test_steps_match_brute_force_for_every_filter_order(spark):
    rng = Random(0)
    bodies = [
        generate_text(0, 199),
        generate_text(1, 200),
        generate_text(2, 60) * 5,
        "a b a b",
        "a b a b a",
        "AAA" + "é" * 97,
        "A" + "😀" * 32,
    ]
    texts = [
        body + uppercase + symbol
        for body in bodies
        for uppercase in ("", "X" * 99)
        for symbol in ("", "|")
    ] + edge_case_texts()
    rows = [
        (doc_id, text, rng.choice(["en", "de", "", None]))
        for doc_id, text in enumerate(texts * 3)
    ]
    rows += [
        rows[0],
        rows[1],
        rows[-1],
        (None, texts[0], "en"),
        (None, "alone", "fr"),
        (2, texts[3], "de"),
    ]
    labels = [
        (rng.choice([*range(120), None]), *rng.choices([0, 1, None], k=2))
        for _ in range(150)
    ]

    labels_df = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )
    label_conditions = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    audit = audit_filters(
        with_conflicting_columns(documents(spark, rows)),
        standard_rules(),
        "copy",
        labels_df,
        label_conditions,
    )
    assert_same_rows(audit.steps(), brute_force_filter_audit(rows, labels))


def test_supports_custom_rules_grouping_and_filter_orders(spark):
    rows = [
        (1, "a b", "en", "web"),
        (2, "a", "de", "web"),
        (3, "b c", "en", "web"),
        (4, "c", "en", "news"),
    ]
    rules = {
        "one word": F.size("words") == 1,
        "has a": F.when(F.col("text").contains("a"), True),
    }
    audit = audit_filters(documents(spark, rows), rules, by="source")
    expected_subsets = [
        ([], 3),
        (["one word"], 2),
        (["has a"], 1),
        (["one word", "has a"], 1),
    ]
    assert_same_rows(
        audit.subsets().filter("part = 'web'").drop("part"), expected_subsets
    )
    steps = (
        audit.steps([["has a", "one word"]])
        .filter("part = 'web'")
        .drop("part", "filter_order")
    )
    assert_same_rows(
        steps, [(1, 1, 2, 0, 1, 3, "has a"), (2, 1, 0, 1, 0, 1, "one word")]
    )
    with pytest.raises(ValueError, match="different filters"):
        audit.steps([["has a", "has a"]])


def test_empty_table_produces_no_steps(spark):
    assert (
        audit_filters(documents(spark, []), standard_rules(), "copy").steps().isEmpty()
    )
