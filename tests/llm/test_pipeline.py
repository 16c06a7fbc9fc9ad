import pyarrow as pa

import corpus_pipeline
from clickloom.session import TEXT_BATCH_BYTES
from clickloom.sources.tables import create_local_df, table_path
from tests.helpers import assert_rows_equal, rows_of, create_session_with_conf
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)

FOOTER = "Share this page with your friends"
BENCHMARK_ITEM = generate_text(5000, 30)
CLEAN_ROWS = [(n, f"{generate_text(n, 40 + 20 * n)}\n{FOOTER}") for n in range(60)]
# Deliberately corrupted to simulate low-quality text.
LOW_QUALITY_ROWS = [
    (100 + n, generate_text(100 + n, 40 + 30 * n).upper().replace(" ", "### "))
    for n in range(40)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[20][1]),
    (201, f"again {CLEAN_ROWS[59][1]}"),
    CLEAN_ROWS[30],
]
CONTAMINATED_ROW = (300, f"{generate_text(300)} {BENCHMARK_ITEM} {generate_text(301)}")


def write_tables(spark, tables_dir, rows) -> str:
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_ROWS] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_ROWS
    ]
    tables = {
        "documents": create_documents_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_local_df(spark, labels, "doc_id BIGINT, quality INT"),
        "benchmark": create_local_df(
            spark, [(0, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(tables_dir), name))
    return str(tables_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, output):
    tables_dir = write_tables(
        spark,
        tmp_path,
        [
            *CLEAN_ROWS,
            *LOW_QUALITY_ROWS,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            *EDGE_CASE_ROWS,
        ],
    )
    corpus_pipeline.main(["--tables", tables_dir, "--output", output.folder.path])
    *stage_dfs, pieces_df = (output.read(name) for name, _ in corpus_pipeline.STAGES)
    assert all(
        df.dtypes == spark.read.parquet(table_path(tables_dir, "documents")).dtypes
        for df in stage_dfs
    )
    filtered, stripped, deduplicated, decontaminated = (
        rows_of(df.select("doc_id", "text", "n_chars")) for df in stage_dfs
    )

    def get_regular_doc_ids(rows):
        return [
            doc_id for doc_id, *_ in rows if doc_id is not None and 0 <= doc_id < 9000
        ]

    assert (
        get_regular_doc_ids(filtered)
        == get_regular_doc_ids(stripped)
        == sorted([*range(60), 30, 200, 201, 300])
    )
    assert len(filtered) == len(stripped) and all(
        text.strip() for _, text, _ in filtered
    )
    assert [doc_id for doc_id, text, _ in stripped if FOOTER in text] == [0]
    assert all(n_chars == len(text) for _, text, n_chars in stripped)
    assert get_regular_doc_ids(deduplicated) == [
        *range(60),
        300,
    ] and get_regular_doc_ids(decontaminated) == list(range(60))
    num_tokens = sum(
        len(reference_token_ids("word_bpe_49k.json", text)) + 1
        for _, text, _ in decontaminated
    )
    assert_rows_equal(
        pieces_df.selectExpr("sum(length)", "count_if(piece = 0)"),
        [(num_tokens, len(decontaminated))],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


def test_arrow_batch_size_is_limited_without_truncating_texts(spark):
    session = create_session_with_conf(spark, {TEXT_BATCH_BYTES.key: 10_000})
    corpus_pipeline.pack_sequences(
        session, create_documents_df(session, CLEAN_ROWS[:1]), ""
    )
    texts_df = session.range(0, 50, numPartitions=1).selectExpr(
        "repeat('word ', 3000) AS text"
    )

    def compute_batch_sizes(batches):
        return (
            pa.record_batch({"size": [len("".join(batch["text"].to_pylist()))]})
            for batch in batches
        )

    assert_rows_equal(
        texts_df.mapInArrow(compute_batch_sizes, "size BIGINT"), [(15_000,)] * 50
    )
