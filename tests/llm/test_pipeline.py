import pytest

import corpus_pipeline
from doorstep.llm.reports import build_packing_plan
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted

BENCHMARK_ITEM = " ".join(random_words(500, 30, 200))
CLEAN_DOCUMENTS = [(n, " ".join(random_words(n, 200, 200)), "a") for n in range(60)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    # The low-quality documents and the credential are synthetic test data.
    low_quality_rows = [
        (100 + n, "!!! ".join(random_words(100 + n, 200, 200)), "b") for n in range(20)
    ]
    duplicate_rows = [
        (200, CLEAN_DOCUMENTS[0][1], "b"),
        (201, " ".join(apply_random_edits(CLEAN_DOCUMENTS[1][1].split(), 1, 2)), "b"),
    ]
    contaminated_row = (
        202,
        f"{' '.join(random_words(202, 200, 200))} {BENCHMARK_ITEM}",
        "b",
    )
    secret_row = (
        203,
        f"{' '.join(random_words(203, 200, 200))} token=k3J9x0Qm2LpA7",
        None,
    )
    edge_case_rows = [
        CLEAN_DOCUMENTS[2],
        (None, CLEAN_DOCUMENTS[3][1], "a"),
        (204, None, "a"),
        (205, "", "a"),
    ]
    labels = [(n, 1, 0) for n in range(40)] + [(100 + n, 0, 0) for n in range(10)]
    tables = {
        "documents": make_dataframe(
            spark,
            [
                *CLEAN_DOCUMENTS,
                *low_quality_rows,
                *duplicate_rows,
                contaminated_row,
                secret_row,
                *edge_case_rows,
            ],
            DOCUMENT_SCHEMA,
        ),
        "labels": make_dataframe(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": make_dataframe(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_every_stage_before_packing(spark, data_dir):
    masked_row = (203, f"{' '.join(random_words(203, 200, 200))} token=[SECRET]", None)
    expected = build_packing_plan(
        make_dataframe(spark, [*CLEAN_DOCUMENTS, masked_row], DOCUMENT_SCHEMA),
        with_ids=True,
    )
    assert collect_sorted(corpus_pipeline.run(spark, data_dir)) == collect_sorted(
        expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    docs = make_dataframe(spark, [], DOCUMENT_SCHEMA)
    result = stage(spark, docs, data_dir)
    assert result.count() == 0
    assert name == "packing" or result.dtypes == docs.dtypes
