import random
from os.path import commonprefix

import pytest

from depotlake.llm.line_dedup import delete_repeated_runs
from depotlake.llm.suffix_array import build_suffix_array
from depotlake.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    make_edge_case_rows,
)


def reference_dedup(texts: list[str], min_chars: int) -> list[str]:
    """Deduplicate runs of lines by brute force, comparing each suffix with all earlier ones."""
    seen_suffixes, results = [], []
    for text in texts:
        lines, deleted_indices = text.split("\n"), set()
        for start in range(len(lines)):
            run = max(
                (commonprefix([lines[start:], suffix]) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            if sum(len(line) + 1 for line in run) >= min_chars:
                deleted_indices.update(range(start, start + len(run)))
            seen_suffixes.append(lines[start:])
        results.append(
            "\n".join(
                line for index, line in enumerate(lines) if index not in deleted_indices
            )
        )
    return results


def test_suffix_array_is_sorted_with_correct_lcp(spark, many_tasks):
    rng = random.Random(5)
    prefix = rng.choices(range(3), k=27)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(25)]
    sequences += [prefix + [0, 1], prefix + [1], prefix, prefix, [1] * 21, [0, 1] * 9]
    rows = [
        (n, position, symbol, "x")
        for n, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    results = build_suffix_array(
        create_small_dataframe(
            spark, rows, "sequence int, position int, symbol long, payload string"
        )
    ).collect()

    results.sort(key=lambda row: row.slot)
    suffixes = [sequences[row.sequence][row.position :] for row in results]
    assert [row.slot for row in results] == list(range(1, len(rows) + 1))
    assert suffixes == sorted(suffixes)
    assert [row.lcp for row in results] == [0] + [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


@pytest.mark.parametrize("min_chars", [1, 12])
def test_deduplication_matches_brute_force(spark, many_tasks, min_chars):
    rng = random.Random(min_chars)
    common_lines = ["", "a", "bb", "cccc", "a rather long line"]

    def generate_line() -> str:
        return (
            rng.choice(common_lines) if rng.random() < 0.85 else f"once {rng.random()}"
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 14))) for _ in range(60)
    ]
    texts += [texts[3], "a\n" * 15, "\n".join([texts[7], "new", texts[9]])]
    deduplicated_df = delete_repeated_runs(
        make_documents(spark, list(enumerate(texts))), min_chars
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        enumerate(reference_dedup(texts, min_chars)),
    )


def test_reports_deleted_runs_and_preserves_edge_case_rows(spark):
    notice = "This notice is long enough to count as a repeat by itself."
    rows = [
        (1, f"Yes.\n{notice}\nEnd."),
        (2, f"Yes.\nOwn line.\n{notice}\nEnd.\nOwn too.\n{notice}"),
        (3, notice),
    ]
    deduplicated_df = delete_repeated_runs(
        make_documents(spark, rows + make_edge_case_rows())
    )

    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "notes",
        "deleted_lines",
        "deleted_runs",
    ]
    actual = deduplicated_df.select(
        "doc_id", "text", "deleted_lines", "deleted_runs", "`a.b`"
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.deleted_runs)), row[4]) for row in actual]
    changed_rows = [
        (2, "Yes.\nOwn line.\nOwn too.", 3, [(2, 3), (5, 5)], "mine"),
        (3, "", 1, [(0, 0)], "mine"),
    ]
    assert_same_rows(
        actual,
        changed_rows
        + [(*row, 0, [], "mine") for row in [rows[0], *make_edge_case_rows()]],
    )


def test_filter_on_long_deduplicated_text_runs_in_linear_time(spark):
    lines = [f"line {index}" for index in range(150_000)]
    deduplicated_df = delete_repeated_runs(
        make_documents(spark, [(1, "\n".join([*lines, lines[0]]))]), min_chars=1
    )
    assert deduplicated_df.filter("text <> ''").first().text == "\n".join(lines)


def test_empty_input(spark):
    assert delete_repeated_runs(make_documents(spark, [])).isEmpty()


def test_conflicting_columns_are_replaced_case_insensitively(spark):
    docs_df = create_small_dataframe(
        spark,
        [(1, "One line.", "mine")],
        "doc_id long, Text string, DELETED_LINES string",
    )
    assert_same_rows(
        delete_repeated_runs(docs_df).select("text", "deleted_lines"),
        [("One line.", 0)],
    )
