"""Five-stage pipeline that turns raw documents into token files for training.

Each stage consumes the full output of the previous stage. Outputs are written as Parquet to the
shared scratch directory and read back, so losing an executor only recomputes the current stage.
A stage's temporary tables are deleted when it finishes, and its output when the next one finishes.

All stages accept null and duplicate ids, texts of any length and empty tables. All but the last
pass every column through unchanged, regardless of its name.
"""

import logging
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmpanel.llm.decontamination import drop_contaminated
from firmpanel.llm.language import LanguageModel, drop_unidentified, fit_language_model
from firmpanel.llm.mixing import assign_round_robin_weights, mix_sources
from firmpanel.llm.near_duplicates import drop_near_duplicates
from firmpanel.llm.queries import (
    WEIGHT_CYCLE,
    read_benchmark,
    read_documents,
    store_and_index,
)
from firmpanel.llm.tables import text_or_empty
from firmpanel.sources.paths import join_path, require_empty_folder
from firmpanel.sources.scratch import cleaning_up, new_scratch_path, temporary_folder
from firmpanel.sources.sinks import write_new_table

logger = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop texts that are null, contain no letters or are far from every language in ``model``.

    By default the model is fitted on the documents' ``lang`` labels; rows with a null label are
    classified but excluded from training. With no model and no labels, languages cannot be
    checked, so the stage logs a warning and keeps every text that contains a letter.
    """
    model = model or fit_language_model(docs)
    if model.centroids.isEmpty():
        logger.warning(
            "no language model and no text with a lang: languages are not checked"
        )
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return drop_unidentified(docs, model)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, and identical rows are kept once. Null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null texts never match."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of words.

    Repeated documents keep their id. Null counts as a source, and a source with no words produces
    no rows.
    """
    return mix_sources(docs, assign_round_robin_weights(docs, WEIGHT_CYCLE))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the mixed corpus as token files and return each document copy's position and checksum.

    A null or empty text is written as just the end-of-text token, and null ids sort last.
    """
    folder = folder or new_scratch_path(spark, "tokens")
    logger.info("writing token files to %s", folder)
    return store_and_index(docs, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    language_model: LanguageModel | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Token files are written to ``tokens`` and the returned table to ``index`` under ``output_dir``,
    which must be new or empty and defaults to a path in the shared scratch directory. All
    intermediate data is deleted.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    require_empty_folder(spark, output_dir)
    stage_overrides = {
        keep_known_languages: partial(keep_known_languages, model=language_model),
        write_tokens: partial(write_tokens, folder=join_path(output_dir, "tokens")),
    }
    docs = read_documents(spark, sf_dir)
    index_dir = join_path(output_dir, "index")
    with ExitStack() as previous_cleanup:
        for name, stage in STAGES:
            with ExitStack() as current_cleanup:
                folder = current_cleanup.enter_context(temporary_folder(spark, name))
                with cleaning_up(spark):
                    result = stage_overrides.get(stage, stage)(spark, docs, sf_dir)
                    docs = write_new_table(
                        result, index_dir if stage is write_tokens else folder
                    )
                previous_cleanup.close()
                previous_cleanup.push(current_cleanup.pop_all())
    return docs
