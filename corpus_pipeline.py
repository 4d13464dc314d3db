"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last
preserve the columns of ``docs`` and recompute ``n_chars`` when they modify the text. Handling of NULLs,
duplicate rows and empty tables is defined by each stage's operator.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerlot.functions.values import quote_identifier
from cornerlot.llm.line_dedup import remove_repeated_chunks
from cornerlot.llm.pii import redact_pii
from cornerlot.llm.queries import fit_quality_classifier, packed_pieces
from cornerlot.llm.simhash import drop_near_duplicates
from cornerlot.llm.tables import load
from cornerlot.session import start_session
from cornerlot.sources.tables import write_parquet
from cornerlot.storage import new_folder_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in ``sf_dir``."""
    classifier = fit_quality_classifier(spark, sf_dir)
    return _apply_text_operator(
        docs, lambda df: classifier.classify(df).filter("predicted = 1"), rewrites=False
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, keeping the first occurrence. Drop documents that this leaves blank."""
    keep_condition = r"removed_chunks = 0 OR text RLIKE r'\S'"
    return _apply_text_operator(
        docs,
        lambda df: remove_repeated_chunks(df).filter(keep_condition),
        rewrites=True,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace email addresses, IP addresses, card numbers and phone numbers with placeholders."""
    return _apply_text_operator(docs, redact_pii, rewrites=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, and return one row per piece with its token ids."""
    return packed_pieces(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the final stage's output.

    Each stage is written to ``<output>/<stage>``, by default in the shared directory, and read back by the next.
    """
    docs = load(spark, sf_dir, "documents")
    output_dir = output or new_folder_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the table of each stage"
    )
    args = parser.parse_args()
    run(start_session(), args.data_dir, args.output)


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], rewrites: bool
) -> DataFrame:
    """Apply ``operator`` with all columns except ``text`` nested in a struct so its outputs cannot overwrite them."""
    passthrough_struct = F.struct(
        *[quote_identifier(name) for name in docs.columns if name != "text"]
    )
    result_df = operator(
        docs.select("doc_id", "text", passthrough_struct.alias("others"))
    )
    updated_columns = {"text": F.col("text")}
    if rewrites and "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return result_df.select(
        *[
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


if __name__ == "__main__":
    main()
