import random
import re

import pytest

from furrow.llm import decontamination, phrases
from furrow.llm.decontamination import (
    build_index,
    contamination,
    drop_contaminated,
    search_index,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    generate_prose,
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_match_end(tokens, start, phrase, slop):
    n_matched = 0
    for pos in range(start, min(start + len(phrase) + slop, len(tokens))):
        n_matched += tokens[pos] == phrase[n_matched]
        if n_matched == len(phrase):
            return pos + 1
    return None


def brute_force_matches(rows, items, window, slop=0):
    expected = []
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for item_id, item_tokens in (
            (item_id, tokenize(item)) for item_id, item in items
        ):
            for pos in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
                for start in (
                    i for i, word in enumerate(tokens) if word == item_tokens[pos]
                ):
                    if end := find_match_end(
                        tokens, start, item_tokens[pos : pos + window], slop
                    ):
                        matched_positions.update(range(start, end))
                        matched_ids.add(item_id)
        expected.append(
            (doc_id, len(tokens), len(matched_positions), sorted(matched_ids - {None}))
        )
    return sort_rows(expected)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").coalesce(2)


def planted():
    items = [(i, generate_prose(f"item {i}", 25)) for i in (2, 10, 11)]
    first, second, third = (text for _, text in items)
    items += [
        (12, first),
        (13, "ROW twice"),
        (14, None),
        (15, "?!"),
        (None, "an id"),
        (2, first),
    ]
    rows = [
        (1, f"{generate_prose(1, 20)} {first} {generate_prose(2, 20)}"),
        (
            2,
            " -- ".join(tokenize(second)[3:15])
            .title()
            .replace("Ñ", "ñ")
            .replace("Ss", "ß"),
        ),
        (3, " ".join(tokenize(third)[:9])),
        (4, " ".join(tokenize(third)[9:18])),
        (5, f"{generate_prose(5, 30_000)} {second} {first}"),
    ]
    return rows + EDGE_CASE_ROWS, items


def test_detects_injected_passages_and_handles_edge_cases(spark):
    rows, items = planted()
    docs_df = documents(spark, rows, ["n_words", "segment", "term"])
    actual = sort_rows(contamination(docs_df, benchmark(spark, items)).collect())
    assert actual == brute_force_matches(rows, items, 10)
    assert (1, 65, 25, [2, 12]) in actual and (3, 9, 0, []) in actual


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_frequent_words_across_segments_and_benchmark_blocks(
    spark, monkeypatch, slop
):
    monkeypatch.setattr(decontamination, "SEGMENT_BYTES", 300)
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 50)
    monkeypatch.setattr(phrases, "CANDIDATES_PER_STEP", 40)
    rng = random.Random(2)
    rows = [
        (i, " ".join(rng.choices("abcde", k=rng.randint(0, 40)))) for i in range(50)
    ]
    items = [
        (i, " ".join(rng.choices("abcdef", k=rng.randint(3, 7)))) for i in range(8)
    ]
    result_df = contamination(documents(spark, rows), benchmark(spark, items), 4, slop)
    assert sort_rows(result_df.collect()) == brute_force_matches(rows, items, 4, slop)


def test_persisted_index_returns_exact_and_proximity_matches(spark, out):
    build_index(
        documents(spark, [(7, "So: red, green, blue! Then red and green and blue.")]),
        out,
    )
    matches_df = search_index(
        spark.read.parquet(out), benchmark(spark, [(1, "Red green blue")]), slop=2
    )
    spans = sort_rows(
        matches_df.select("doc_id", "item_id", "start", "end", "exact").collect()
    )
    assert spans == [(7, 1, 1, 4, True), (7, 1, 5, 10, False)]


def test_drops_only_contaminated_rows(spark, as_if_large):
    docs_df = documents(spark, EDGE_CASE_ROWS, ["row", "row_id"])
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, "a first text"), (2, "without")])
    )
    assert clean_df.columns == docs_df.columns
    expected = [
        row for row in EDGE_CASE_ROWS if not re.search("first|without", row[1] or "")
    ]
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_handles_empty_inputs(spark):
    assert (
        contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert sort_rows(result_df.collect()) == [(1, 2, 0, [])]
