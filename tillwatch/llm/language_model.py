"""Score text with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts, without pruning. Each order needs one shuffle for
its n-grams and one for their contexts, and the n-grams' suffixes provide the continuation counts
for the next lower order. Each shard's task writes its counts as a sorted hash array. Scoring tasks
memory-map these files, so the texts being scored are never shuffled.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token appended.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    Words,
    to_struct_array,
    sizes_to_offsets,
    expand_group_indices,
    iter_text_slices,
)
from tillwatch.llm.corpus import eager_shuffle_cleanup, materialize
from tillwatch.llm.hash_arrays import MemoryMappedTable, hash_columns, write_shard
from tillwatch.llm.ngram_counts import RUNS_SCHEMA, Counts
from tillwatch.session import get_shared_dir
from tillwatch.sources.files import Files

MANIFEST_FILE = "model.json"

# Approximate upper bound on n-grams per shard, which limits memory use per task.
TOKENS_PER_SHARD = 750_000
# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SLICE_BYTES = 2 * 2**20
_EOS_HASH = 0
# ID 0 is the unknown token and ID 1 the start token. Vocabulary words follow, most frequent first.
_START_ID, _FIRST_WORD_ID = 1, 2


@dataclass(frozen=True)
class NgramModel:
    """Model metadata. `uri` is the tables' path prefix; `discounts` has one entry per order."""

    uri: str
    n_shards: int
    n_tokens: int
    n_types: int
    discounts: Sequence[Sequence[float]]


def train(docs: DataFrame, out_dir: str, order: int = 3) -> NgramModel:
    """Train a model on the `text` column and save it to `out_dir`, which must be new or empty.

    A null or empty text counts as a single EOS token, and duplicate rows are counted each time. A
    model trained on no rows has an empty vocabulary and gives the unknown token probability 1.
    """
    spark = docs.sparkSession
    files = Files(docs.sparkSession, out_dir)
    if order < 1:
        raise ValueError("The order must be positive.")
    if files.names(out_dir):
        raise FileExistsError(f"{out_dir} is not empty.")
    # Use a unique prefix, as Spark identifies directories shipped to executors by base name only.
    uri = f"{files.uri(out_dir)}/{uuid.uuid4().hex[:12]}"
    texts = docs.select("text")
    shared_dir = get_shared_dir(spark)
    scratch_files = Files(spark, shared_dir)
    discounts = []

    with eager_shuffle_cleanup(spark), scratch_files.temporary_folder(
        shared_dir
    ) as runs_dir:
        with scratch_files.temporary_folder(shared_dir) as temp_dir:
            n_shards, n_tokens, n_types = _write_vocabulary(
                texts, uri, f"{temp_dir}/words"
            )
        runs = _count_highest_order_ngrams(
            texts, _ModelTables(spark, uri, n_shards, ["words"]), order
        )
        for n in range(order, 0, -1):
            with scratch_files.temporary_folder(shared_dir) as temp_dir:
                derived_runs = materialize(
                    _write_ngram_counts(runs, uri, n, n_shards), f"{temp_dir}/runs"
                )
                _write_contexts(
                    derived_runs.where("kind = 'context'"), uri, n, n_shards
                )
                discounts.insert(
                    0, _estimate_discounts(derived_runs.where("kind = 'tally'"))
                )
                runs = materialize(
                    derived_runs.where("kind = 'gram'"), f"{runs_dir}/below-{n}"
                )

    model = NgramModel(uri, n_shards, n_tokens, n_types, discounts)
    files.create(f"{out_dir}/{MANIFEST_FILE}", json.dumps(asdict(model)))
    return model


def load(spark: SparkSession, model_dir: str) -> NgramModel:
    """Load a model saved by `train`, even if its directory has since been moved."""
    files = Files(spark, model_dir)
    manifest = json.loads(files.read_bytes(f"{model_dir}/{MANIFEST_FILE}"))
    return NgramModel(
        **manifest | {"uri": f"{files.uri(model_dir)}/{manifest['uri'].split('/')[-1]}"}
    )


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, two scores and `perplexity` for each row of `docs`.

    `score` is the text's log10 probability. `unigram_score` is the same under a baseline unigram
    model with add-one smoothing. A null or empty text is a single EOS token, and long texts are not
    truncated. Null IDs and duplicate rows are scored like any other, and extra columns are ignored.
    """
    orders = range(1, len(model.discounts) + 1)
    table_names = [
        "words",
        *(f"{kind}-{n}" for n in orders for kind in ("grams", "contexts")),
    ]
    tables = _ModelTables(docs.sparkSession, model.uri, model.n_shards, table_names)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapped_tables = tables.open()
        for texts in batches:
            chunks = iter_text_slices(texts, _SLICE_BYTES)
            yield pa.concat_arrays(
                [_score_texts(chunk, mapped_tables, model) for chunk in chunks]
            )

    schema = "n_tokens bigint, n_known bigint, unigram_score double, score double"
    return (
        docs.select(
            "doc_id", F.arrow_udf(score_batches, schema)("text").alias("scored")
        )
        .select("doc_id", "scored.*")
        .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
    )


class _ModelTables:
    """Gives tasks access to model tables: in place if mounted, otherwise through `SparkFiles`."""

    _N_VALUES = {"words": 2, "grams": 1, "contexts": 4}

    def __init__(
        self, spark: SparkSession, uri: str, n_shards: int, names: list[str]
    ) -> None:
        self.n_shards = n_shards
        self._uri = uri
        self._names = names
        self._is_mounted = urlsplit(uri).scheme == "file"
        if not self._is_mounted:
            for name in names:
                spark.sparkContext.addFile(_table_uri(uri, name), recursive=True)

    def open(self) -> dict[str, MemoryMappedTable]:
        def resolve_dir(name: str) -> str:
            path = unquote(urlsplit(_table_uri(self._uri, name)).path)
            return path if self._is_mounted else SparkFiles.get(path.rpartition("/")[2])

        return {
            name: MemoryMappedTable(
                resolve_dir(name), self.n_shards, self._N_VALUES[name.partition("-")[0]]
            )
            for name in self._names
        }


def _table_uri(uri: str, name: str) -> str:
    return f"{uri}-{name}"


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count of each text, including EOS."""
    words = Words.of(pc.ascii_lower(texts))
    return np.insert(words.hashes(), words.bounds[1:], _EOS_HASH), words.counts + 1


def _build_ngrams(token_ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return one column per token, holding the IDs of the n-gram that ends at that token."""
    positions = expand_group_indices(lengths)[1]
    lags = reversed(range(order))
    return np.array(
        [np.where(positions >= lag, np.roll(token_ids, lag), _START_ID) for lag in lags]
    )


def _group_by_shard(df: DataFrame, n_shards: int) -> GroupedData:
    """Group by shard, adding a placeholder row to each so that empty shards still get a file."""
    placeholders = df.sparkSession.range(n_shards, numPartitions=1).toDF("shard")
    return df.unionByName(placeholders, allowMissingColumns=True).groupBy("shard")


def _write_vocabulary(
    texts: DataFrame, uri: str, scratch_path: str
) -> tuple[int, int, int]:
    """Write each token's ID and count, and return the number of shards, tokens and types."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch[0], _SLICE_BYTES)
        ):
            codes, word_hashes = pd.factorize(_hash_tokens(chunk)[0])
            yield pa.record_batch(
                {"word": word_hashes.view(np.int64), "n": np.bincount(codes)}
            )

    partial_counts = texts.mapInArrow(count_words, "word bigint, n bigint")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), scratch_path
    )
    n_tokens, n_types = word_counts.agg(F.zeroifnull(F.sum("n")), F.count("*")).first()
    n_shards = (
        n_tokens // TOKENS_PER_SHARD
        + texts.sparkSession.sparkContext.defaultParallelism
    )

    def write_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard, rows = key[0].as_py(), rows.drop_null()
        rows = rows.sort_by([("n", "descending"), ("word", "ascending")])
        # Shards are random samples, so interleaving their ranks approximates the global rank.
        token_ids = _FIRST_WORD_ID + shard + n_shards * np.arange(len(rows))
        keys = rows["word"].to_numpy().view(np.uint64)
        values = np.array([token_ids, rows["n"]])
        write_shard(_table_uri(uri, "words"), shard, keys, values)
        return pa.table({"shard": [shard]})

    shard = F.expr(f"shiftrightunsigned(shiftrightunsigned(word, 32) * {n_shards}, 32)")
    _force_evaluation(
        _group_by_shard(word_counts.withColumn("shard", shard), n_shards).applyInArrow(
            write_group, "shard bigint"
        )
    )
    return n_shards, n_tokens, n_types


def _count_highest_order_ngrams(
    texts: DataFrame, tables: _ModelTables, order: int
) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = tables.open()["words"]
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch[0], _SLICE_BYTES)
        ):
            hashes, lengths = _hash_tokens(chunk)
            ngrams = _build_ngrams(vocabulary.lookup(hashes)[0], lengths, order)
            yield Counts.sum(ngrams, np.ones((1, len(hashes)))).as_runs(
                "gram", tables.n_shards
            )

    return texts.mapInArrow(count_ngrams, RUNS_SCHEMA)


def _write_ngram_counts(runs: DataFrame, uri: str, n: int, n_shards: int) -> DataFrame:
    """Write the n-gram counts for one order and return runs of the statistics derived from them.

    `context` runs hold each context's total count and its number of successors with count 1, 2 and
    3+. `gram` runs hold each suffix's continuation count (distinct predecessors), or its raw count
    if it starts a text and so has only one predecessor. `tally` runs hold the counts of counts.
    """

    def write_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = Counts.merge(batches, n, 1)
        write_shard(
            _table_uri(uri, f"grams-{n}"), key[0].as_py(), merged.keys, merged.values
        )
        ngrams, counts = merged.grams, merged.values[0]
        context_stats = np.array([counts, counts == 1, counts == 2, counts > 2])
        yield Counts.sum(ngrams[:-1], context_stats).as_runs("context", n_shards)
        if n > 1:
            weights = np.where(ngrams[1] == _START_ID, counts, 1)
            yield Counts.sum(ngrams[1:], weights[None]).as_runs("gram", n_shards)
        counts_of_counts = json.dumps(
            [int((counts == count).sum()) for count in range(1, 5)]
        )
        yield pa.record_batch(
            {"kind": ["tally"], "shard": [0], "run": [counts_of_counts.encode()]}
        )

    return _group_by_shard(runs, n_shards).applyInArrow(write_group, RUNS_SCHEMA)


def _write_contexts(runs: DataFrame, uri: str, n: int, n_shards: int) -> None:
    """Write the contexts for one order. Most have a total of 1; those are implicit and omitted."""

    def write_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = Counts.merge(batches, n - 1, 4)
        shard = key[0].as_py()
        keep_mask = merged.values[0] > 1
        table_uri = _table_uri(uri, f"contexts-{n}")
        write_shard(
            table_uri, shard, merged.keys[keep_mask], merged.values[:, keep_mask]
        )
        yield pa.record_batch({"shard": [shard]})

    _force_evaluation(
        _group_by_shard(runs, n_shards).applyInArrow(write_group, "shard bigint")
    )


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _estimate_discounts(counts_of_counts: DataFrame) -> Sequence[float]:
    shard_counts = F.from_json(F.col("run").cast("string"), "array<bigint>")
    n = counts_of_counts.agg(*(F.sum(shard_counts[i]) for i in range(4))).first()
    if not all(n):
        return FALLBACK_DISCOUNTS
    ratio = n[0] / (n[0] + 2 * n[1])
    discounts = tuple(
        count - (count + 1) * ratio * n[count] / n[count - 1] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _score_texts(
    texts: pa.Array, tables: dict[str, MemoryMappedTable], model: NgramModel
) -> pa.StructArray:
    hashes, lengths = _hash_tokens(texts)
    text_starts = sizes_to_offsets(lengths)[:-1]
    token_ids, word_counts = tables["words"].lookup(hashes)
    ngrams = _build_ngrams(token_ids, lengths, len(model.discounts))

    probs = np.full(len(token_ids), 1 / (model.n_types + 1))
    has_context = np.full(len(token_ids), model.n_tokens > 0)
    for n, discounts in enumerate(model.discounts, 1):
        active_idx = np.flatnonzero(has_context)
        # Tokens ending the same n-gram share a probability, so compute it once per distinct n-gram.
        codes, keys = pd.factorize(hash_columns(ngrams[-n:].take(active_idx, axis=1)))
        unique_idx = np.empty(len(keys), np.int64)
        unique_idx[codes] = active_idx
        [counts] = tables[f"grams-{n}"].lookup_each(keys)
        context_keys = hash_columns(ngrams[-n:-1].take(unique_idx, axis=1))
        total, *successor_counts = tables[f"contexts-{n}"].lookup(context_keys)
        backoff_mass = sum(
            d * row for d, row in zip(discounts, successor_counts)
        ) + discounts[0] * (total == 0)
        discounted_counts = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
        probs[active_idx] = (
            (discounted_counts + backoff_mass * probs[unique_idx])
            / np.maximum(total, 1)
        )[codes]
        # The next order's context was seen if and only if the n-gram ending one token earlier was.
        has_context[active_idx] = (counts > 0)[codes]
        has_context = np.roll(has_context, 1)
        has_context[text_starts] = model.n_tokens > 0

    unigram_probs = (word_counts + 1) / (model.n_tokens + model.n_types + 1)
    return to_struct_array(
        n_tokens=lengths,
        n_known=np.add.reduceat(word_counts > 0, text_starts, dtype=np.int64),
        unigram_score=np.add.reduceat(np.log10(unigram_probs), text_starts),
        score=np.add.reduceat(np.log10(probs), text_starts),
    )
