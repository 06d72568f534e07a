"""Tests for boilerplate removal, using synthetic notices and log lines."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tripcast.llm import queries
from tripcast.llm.line_templates import LineTemplates, TemplateSettings

pytestmark = pytest.mark.usefixtures("without_python")


def reference_template_removal(rows, settings=TemplateSettings()):
    """Return each document's cleaned text, computed line by line in plain Python."""

    def parse_line(line):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        leaf = (len(tokens), *masked[: settings.leading_tokens])
        return leaf, masked if set("".join(masked)) - set("<*>") else tokens

    lines = [
        (doc_id, line_no, *parse_line(line))
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
    ]
    support = Counter(
        (leaf, *pos_token)
        for *_, leaf, tokens in lines
        for pos_token in enumerate(tokens)
    )
    occurrences = defaultdict(list)
    long_line_keys = set()
    texts = dict(rows)
    for doc_id, line_no, leaf, tokens in lines:
        if counts := [support[leaf, *pos_token] for pos_token in enumerate(tokens)]:
            min_support = sorted(counts)[
                -math.ceil(round(len(counts) * settings.similarity, 9))
            ]
            template = [
                token if n >= min_support else "<*>" for token, n in zip(tokens, counts)
            ]
            occurrences[leaf, *template].append((doc_id, line_no))
            if len(tokens) > settings.short_tokens:
                template_key = (leaf, *template)
                if 2 * tokens.count("<*>") > len(tokens):
                    template_key = tuple(texts[doc_id].split("\n")[line_no].split())
                    occurrences[template_key].append((doc_id, line_no))
                long_line_keys.add(template_key)
    recurring = [
        locations
        for template_key, locations in occurrences.items()
        if len(dict(locations))
        >= (2 if template_key in long_line_keys else settings.min_documents)
    ]
    removed_lines = {
        loc
        for locations in recurring
        for loc in locations
        if loc[0] != min(locations)[0]
    }
    return {
        doc_id: "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in removed_lines
        )
        for doc_id, text in rows
    }


def test_masks_variable_fields_and_removes_matching_lines(spark):
    def make_notices(n):
        name = generate_text(n, words=1)
        return f"Posted by {name} on 2021-03-{n} in News\n12:0{n} mail {name}@example.com sent"

    rare_lines = {
        n: "\nSeen in four documents only" * (n < 4) + f"\n{n} {n * n}"
        for n in range(7)
    }
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n)}\n{make_notices(n)}\n{rare_lines[n]}")
            for n in range(7)
        ],
    )
    templates = LineTemplates.parse(docs)
    assert sorted(templates.report().collect()) == [
        ("<*> mail <*> sent", 7),
        ("Posted by <*> on <*> in News", 7),
    ]
    for row in templates.remove_from(docs, keep_first=False).collect():
        assert row.text == f"{generate_text(row.doc_id)}\n{rare_lines[row.doc_id]}"
        assert (row.n_lines_removed, row.n_chars) == (2, len(row.text))
    removed_counts_df = templates.remove_from(docs).select("doc_id", "n_lines_removed")
    assert dict(removed_counts_df.collect()) == {0: 0} | dict.fromkeys(range(1, 7), 2)


def test_long_lines_are_deduplicated_when_in_two_or_more_documents(spark):
    def make_line(seed, num_words):
        return generate_text(seed, num_words, per_line=num_words)

    def make_numeric_line(start):
        return " ".join(["Total", *map(str, range(start, start + 60))])

    duplicate_lines = [make_line("pair", 51)] * 2 + [make_numeric_line(0)] * 2
    duplicate_lines += [f"{make_line('dated', 60)} 2021-03-0{n}" for n in range(1, 5)]
    retained_lines = [make_line("short", 50)] * 4 + [
        make_numeric_line(100),
        make_numeric_line(200),
    ]
    retained_lines += ["\n".join([make_line("one document", 60)] * 2)]
    rows = [
        (n, f"{generate_text(n)}\n{suffix}")
        for n, suffix in enumerate(duplicate_lines + retained_lines)
    ]
    docs = documents(spark, rows)
    cleaned_df = LineTemplates.parse(docs).remove_from(docs).select("doc_id", "text")
    expected = dict(rows) | {n: generate_text(n) for n in (1, 3, 5, 6, 7)}
    assert dict(cleaned_df.collect()) == expected
    assert reference_template_removal(rows) == expected


def test_leaves_with_many_lines_match_reference(spark):
    rng = random.Random(1)
    settings = TemplateSettings(leading_tokens=1, min_documents=3)
    tokens = ["a", "a", "a", "b", "b", "c", "d", "e", "f", "7", "x://y"]
    lines = [" ".join(rng.choices(tokens, k=rng.randint(0, 10))) for _ in range(900)]
    rows = [(n, "\n".join(lines[n::150])) for n in range(150)]
    docs = documents(spark, rows).repartition(3)
    cleaned_df = LineTemplates.parse(docs, settings).remove_from(docs)
    assert dict(
        cleaned_df.select("doc_id", "text").collect()
    ) == reference_template_removal(rows, settings)


def test_query_matches_reference(spark, small_dir):
    rows = [row[:2] for row in read_parquet_rows(small_dir)]
    cleaned_df = queries.remove_template_lines(spark, small_dir).select(
        "doc_id", "text"
    )
    assert dict(cleaned_df.collect()) == reference_template_removal(rows) != dict(rows)


def test_removes_only_boilerplate_from_edge_case_rows(spark):
    boilerplate_rows = [
        (doc_id, text and f"{text}\nAll the same", *rest)
        for doc_id, text, *rest in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(
        documents(spark, boilerplate_rows + [(10, generate_text("copied"))] * 6)
    )
    cleaned_df = LineTemplates.parse(docs).remove_from(docs).drop("n_lines_removed")
    expected = [row[:2] for row in EDGE_CASE_ROWS if row[0] != -(2**63)]
    expected += [row[:2] for row in boilerplate_rows if row[0] == -(2**63)] + [
        (10, generate_text("copied"))
    ] * 6
    assert_same_rows(
        [row[:2] for row in assert_extra_columns_preserved(cleaned_df, docs)], expected
    )


def test_handles_empty_input(no_docs):
    assert LineTemplates.parse(no_docs).remove_from(no_docs).collect() == []
