"""Test license detection and Dice coefficient scoring. The text surrounding the licenses is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tallyhouse.llm.license_templates import MIT, Template, common_templates
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def dice(first: str, second: str) -> float:
    a, b = (
        Counter(pairwise(re.findall("[a-z0-9]+", text.lower())))
        for text in (first, second)
    )
    return 2 * (a & b).total() / (a.total() + b.total())


def scan(spark, texts, *templates, **options):
    return (
        scan_licenses(documents(spark, enumerate(texts)), *templates, **options)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_each_template_embedded_in_text(spark):
    templates = common_templates()
    results = scan(
        spark,
        [
            f"{generate_text(1, 30)} {template.text} {generate_text(2, 30)}"
            for template in templates
        ],
    )
    assert [(row.license, row.dice, len(row.matches)) for row in results] == [
        (t.license, 1.0, 1) for t in templates
    ]


def test_detects_reworded_wrapped_and_adjacent_licenses(spark):
    reworded = MIT.replace("AUTHORS OR COPYRIGHT HOLDERS", "ACME CORP").replace(
        '"', "“"
    )
    commented = "\n".join(f" * {line}" for line in reworded.splitlines())
    cases = {
        f"/* Copyright © 2001 Acme\n{commented}\n */\nint main;": ["MIT"],
        "All rights reserved. Licenced under the Apache Licence, version 2.0.": [
            "All-Rights-Reserved",
            "Apache-2.0",
        ],
        "Licensed under CC BY-NC 4.0.\nReleased under\nthe MIT License.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        f"{generate_text(1, 60_000)}\nThis work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "This work is licensed under the GNU General Public License, version 9.": [],
        "This work is licensed under the Acme License.": [],
        "She lost her driving license at MIT, and with it all rights to the car.": [],
    }
    results = scan(spark, cases)
    assert [[match.license for match in row.matches] for row in results] == list(
        cases.values()
    )
    assert 0.9 < results[0].dice < 1
    assert results[1].license == "All-Rights-Reserved"
    (match,) = results[3].matches
    assert results[3].text[match.start : match.end] == results[3].text.splitlines()[
        -1
    ].rstrip(".")


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_bounds_do_not_prune_matching_templates(spark, threshold):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(60)]
    passages = [
        " ".join(words[start : start + rng.randint(2, 40)])
        for start in rng.choices(range(40), k=300)
    ]
    templates = [
        Template(str(i), text)
        for i, text in enumerate([" ".join(words), *passages[:6]])
    ]
    for row in scan(spark, passages, templates, threshold=threshold):
        best_score = max(dice(row.text, template.text) for template in templates)
        assert row.dice == (best_score if best_score >= threshold else None)


@pytest.mark.parametrize("templates", [None, []])
def test_edge_case_rows_match_no_license(spark, templates):
    results = scan_licenses(
        documents(spark, make_edge_case_rows()), templates
    ).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(
        make_edge_case_rows()
    )
    assert all(
        (row.matches, row.license, row.dice, row.key) == ([], None, None, "key")
        for row in results
    )
