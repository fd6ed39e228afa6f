"""Tests for template-based benchmark decontamination. The questions are synthetic."""

import pytest

from candlemill.llm.decontamination import Decontaminator, with_templates
from tests.comparing import collect_sorted_rows
from tests.llm.prose import documents, with_clashing_columns

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {5} to the harbour. "
    "How much farther than {6} does {7} have to walk before both of them can rest?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Mara", "Jonas", 12, 7.5, "miles", "miles", "Jonas", "Mara"
)
SHORT_BENCHMARK_ITEM = "which metal melts in warm hands"


def benchmark(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


def test_numbers_units_and_names_become_placeholders(spark):
    templates_df = with_templates(
        documents(spark, [(1, "The ferry took Zoë 1,200.5 km, for $3 in ALL.")])
    )
    assert (
        " ".join(templates_df.first()["template"])
        == "the ferry took <name> <number> <unit> for <unit> <number> in all"
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_flags_copies_and_consistently_reparameterized_variants(
    spark, like_a_cluster, prose, max_broadcast_bytes
):
    cases = [
        (BENCHMARK_ITEM, 1, False),
        (BENCHMARK_ITEM.upper().replace(" ", "!!\n"), 1, False),
        (BENCHMARK_ITEM.lower(), 1, False),
        (BENCHMARK_ITEM[: BENCHMARK_ITEM.index("farther")], 1, False),
        (
            QUESTION_TEMPLATE.format(
                "Ana", "Li", 300, "1,050", "meters", "meters", "Li", "Ana"
            ),
            1,
            True,
        ),
        (
            QUESTION_TEMPLATE.format(
                "Ana", "Li", "nine", "Two", "km", "km", "Li", "Ana"
            ).partition(" How")[0],
            1,
            True,
        ),
        (
            QUESTION_TEMPLATE.format("Ana", "Li", 3, 4, "km", "hours", "Omar", "Eve"),
            None,
            False,
        ),
        (
            QUESTION_TEMPLATE.format("Ana", "Ana", 3, 4, "km", "km", "Ana", "Ana"),
            None,
            False,
        ),
        ("have to walk before both of them can rest", None, False),
        (f"{SHORT_BENCHMARK_ITEM.title()}?", 2, False),
        ("yes indeed", None, False),
        (" ".join(map(str, range(100, 130))), None, False),
    ]
    rows = [
        (doc_id, f"{prose.text(40)} {text} {prose.text(40)}")
        for doc_id, (text, _, _) in enumerate(cases)
    ]
    unusable_items = [
        (3, "yes indeed"),
        (4, None),
        (5, ""),
        (6, " ".join(map(str, range(30)))),
    ]
    benchmark_df = benchmark(
        spark,
        [
            (9, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (2, SHORT_BENCHMARK_ITEM),
            *unusable_items,
        ],
    )
    flagged_df = Decontaminator(
        benchmark_df, max_broadcast_bytes=max_broadcast_bytes
    ).flag(documents(spark, rows))
    assert collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "n_items", "item_id", "reparameterized"
    ) == [
        (
            doc_id,
            item_id is not None,
            int(item_id is not None),
            item_id,
            reparameterized,
        )
        for doc_id, (_, item_id, reparameterized) in enumerate(cases)
    ]
    assert not any(
        operator in flagged_df._jdf.queryExecution().toString()
        for operator in ("EvalPython", "MapIn")
    )


def test_checks_full_text_of_each_row_independently(spark, prose):
    clean_rows = [(1, "fine"), (1, "fine"), (2, ""), (3, None), (None, "fine too")]
    contaminated_rows = [
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (4, f"{prose.text(50_000)} {BENCHMARK_ITEM}"),
        (5, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    clean_df = Decontaminator(benchmark(spark, [(None, BENCHMARK_ITEM)])).remove(
        docs_df
    )
    assert (
        clean_df.dtypes == docs_df.dtypes
        and collect_sorted_rows(clean_df, "doc_id", "text") == clean_rows
    )


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    flagged_df = Decontaminator(benchmark(spark, [])).flag(
        documents(spark, [(1, BENCHMARK_ITEM)])
    )
    assert collect_sorted_rows(flagged_df, "contaminated") == [(False,)]
    assert (
        Decontaminator(benchmark(spark, [(1, BENCHMARK_ITEM)]))
        .flag(documents(spark, []))
        .isEmpty()
    )
