"""Language identification using prediction by partial matching (Cleary and Witten, 1984).

Each language has a tree of byte contexts up to ``order`` bytes long. A byte is encoded in the
longest context in which it was observed, after an escape from each longer one. Escapes use method C
(Moffat, 1990) with full exclusion. The statistics are fixed after training, so a text has one
exact code length per language, and the language with the shortest is the prediction.

An n-gram is a context plus the next byte, packed into an integer with that byte least significant.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    LOW_BYTE_MASKS,
    to_list_array,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
    text_udf,
)
from tillwise.llm.corpus import require_positive, text_digest
from tillwise.operators.ordering import with_position
from tillwise.session import register_pickle_by_value
from tillwise.storage import (
    resolve_arrow_path,
    materialize,
    create_scratch_folder,
    workspace,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"
ORDER = 4
MAX_GRAMS = 4_000_000
MIN_SCORE = 0.5
MAX_COST_RATIO = 2.0

# Pads the context before a text's first byte. This byte never occurs in UTF-8.
_START = b"\xff"
_DRAWS = 1 << 48
# Allowance for a name, an address or a key, which can make up most of a short text.
_SPARE_BITS = 256
_MIN_HELD_OUT = 10
_RATE_DECIMALS = 4

# Per context length: sorted n-grams, their code lengths, sorted contexts, escape code lengths.
type ContextTree = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained context tree for each language, in alphabetical order."""

    order: int
    trees: Mapping[str, ContextTree]


class _StoredTrees(Mapping):
    """Context trees loaded lazily from shared storage. Tasks are sent the paths, not the trees."""

    def __init__(self, files: FileSystem, paths: dict[str, str], order: int) -> None:
        self._files = files
        self._paths = paths
        self._order = order
        self._loaded: dict[str, ContextTree] = {}

    def __getitem__(self, name: str) -> ContextTree:
        if name not in self._loaded:
            with self._files.open_input_stream(self._paths[name]) as stream:
                read = partial(np.lib.format.read_array, stream)
                depths = range(self._order + 1)
                self._loaded[name] = [(read(), read(), read(), read()) for _ in depths]
        return self._loaded[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._paths)

    def __len__(self) -> int:
        return len(self._paths)

    def __reduce__(self) -> tuple:
        return type(self), (self._files, self._paths, self._order)


def train_language_profiles(
    labelled_df: DataFrame,
    order: int = ORDER,
    training_bytes: int | None = None,
    max_grams: int = MAX_GRAMS,
) -> LanguageProfiles:
    """Train profiles on ``text`` and ``lang``, ignoring rows where either is null or empty.

    All texts are used unless ``training_bytes`` is set, in which case whole texts are sampled by
    hash to about that many bytes per language. Every task loads the profiles, so they are pruned to
    the ``max_grams`` most frequent n-grams overall; pruned n-grams are encoded through escapes.
    The profiles remain in shared storage until the application ends.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    require_positive(max_grams=max_grams)
    texts = labelled_df.where((F.col("lang") != "") & (F.col("text") != "")).select(
        "lang", "text"
    )
    with workspace():
        if training_bytes is not None:
            require_positive(training_bytes=training_bytes)
            texts = _sample(texts, training_bytes)
        return LanguageProfiles(
            order, _store_trees(_top_ngram_counts(texts, order, max_grams), order)
        )


def _sample(labelled_df: DataFrame, size: int) -> DataFrame:
    """Sample whole texts totalling about ``size`` bytes per language, as ``lang, text``."""
    texts = labelled_df.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(_DRAWS)) / _DRAWS
    )
    fraction = F.greatest(size / F.sum(F.octet_length("text")), F.min("draw"))
    # Materialize so Spark knows the size and can broadcast the fractions, avoiding a text shuffle.
    fractions = materialize(texts.groupBy("lang").agg(fraction.alias("share")))
    return texts.join(fractions, "lang").where("draw <= share").select("lang", "text")


def _top_ngram_counts(texts: DataFrame, order: int, max_grams: int) -> DataFrame:
    """Return ``lang, depth, gram, count`` for the most frequent n-grams."""
    register_pickle_by_value()
    max_order_counts = texts.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, count long"
    )
    suffixes = F.array(
        *(F.col("gram") % (1 << 8 * size) for size in range(1, order + 2))
    )
    counts = materialize(
        max_order_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "count", F.posexplode(suffixes).alias("depth", "gram"))
        .groupBy("lang", "depth", "gram")
        .agg(F.sum("count").alias("count"))
    )
    if counts.count() <= max_grams:
        return counts
    # An n-gram is never more frequent than its suffix, so pruning leaves no orphaned nodes.
    ranked = with_position(counts, [], [F.desc("count"), "depth", "lang", "gram"])
    return ranked.where(F.col("position") <= max_grams).drop("position")


def _store_trees(counts: DataFrame, order: int) -> _StoredTrees:
    """Build and write each language's tree on the executors, so no one process handles them all."""
    spark = counts.sparkSession
    files, root = resolve_arrow_path(spark, create_scratch_folder(spark, "languages"))

    def write_tree(lang_counts: pa.Table) -> pa.Table:
        path = f"{root}/{uuid.uuid4().hex}.npy"
        with files.open_output_stream(path) as stream:
            for level in _build_context_tree(lang_counts.sort_by("gram"), order):
                for array in level:
                    np.lib.format.write_array(stream, array)
        return pa.table({"lang": lang_counts["lang"][:1], "path": [path]})

    tree_paths = counts.groupBy("lang").applyInArrow(
        write_tree, "lang string, path string"
    )
    return _StoredTrees(files, dict(sorted(tree_paths.collect())), order)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full text.

    ``score`` is the predicted language's likelihood, normalized over all languages. Ties are broken
    alphabetically. A text that is null or has no letters gets ``und`` with score 0, as does every
    text if the profiles are empty. Existing columns with these two names are replaced.
    """
    order, trees = profiles.order, profiles.trees

    def predict(texts: list[bytes]) -> pa.Array:
        labels = np.array([*trees, UNDETERMINED], object)
        label_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        letter_re = regex.compile(LETTER)
        valid_idx = [
            i
            for i, text in enumerate(texts)
            if letter_re.search(text.decode(errors="ignore"))
        ]
        if valid_idx and trees:
            bits = code_lengths(
                [texts[i] for i in valid_idx], list(trees.values()), order
            )
            label_idx[valid_idx] = bits.argmin(axis=0)
            score[valid_idx] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels[label_idx], pa.string()), score], ["lang_pred", "score"]
        )

    prediction = text_udf(predict, "lang_pred string, score double")("text")
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_confidence(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add predictions and keep the rows that are not ``und`` and score at least ``min_score``."""
    return identify_languages(docs, profiles).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )


def drop_language_outliers(
    predictions_df: DataFrame,
    labelled_df: DataFrame,
    max_cost_ratio: float = MAX_COST_RATIO,
) -> DataFrame:
    """Drop rows that compress far worse than the ``labelled_df`` texts of their ``lang_pred``.

    Noise and unknown languages still get a prediction, so ``score`` cannot detect them. A text may
    cost up to ``max_cost_ratio`` times the upper quartile of its language's bits per byte, plus a
    small allowance. A tree compresses even noise well if it was trained on it, so each language is
    trained in two folds, and a text is scored by the fold that cannot contain it.

    A language with too few texts for a baseline uses the lower cost of its two folds and the
    highest available baseline. If no language has enough texts, all rows are kept. Null and empty
    texts are always kept, and all columns are preserved.
    """
    require_positive(max_cost_ratio=max_cost_ratio)
    text_fold = F.crc32(F.col("text").cast("binary")) % 2
    size = F.octet_length("text")

    def label_with_fold(fold: Column) -> DataFrame:
        valid_df = labelled_df.where(F.col("lang") != "")
        return valid_df.select(
            F.concat("lang", fold.cast("string")).alias("lang"), "text"
        )

    trees = train_language_profiles(label_with_fold(text_fold)).trees

    @F.arrow_udf("double")
    def compute_cost(tree_names: pa.Array, texts: pa.Array) -> pa.Array:
        bits = np.full(len(texts), np.nan)
        non_empty = pc.not_equal(texts, "")
        for name in set(trees).intersection(tree_names.unique().to_pylist()):
            rows = pc.indices_nonzero(
                pc.and_(pc.equal(tree_names, name), non_empty)
            ).to_numpy()
            for chunk_slice, chunk in iter_text_chunks(texts.take(rows)):
                (bits[rows[chunk_slice]],) = code_lengths(chunk, [trees[name]], ORDER)
        return pa.array(bits, mask=np.isnan(bits))

    # Deduplicate texts, then build a histogram of rates so no task collects one value per text.
    bits_per_byte = F.round(compute_cost("lang", "text") / size, _RATE_DECIMALS)
    upper_quartile = F.percentile("rate", 0.75, F.col("texts"))
    baselines = (
        label_with_fold(1 - text_fold)
        .where(F.col("text") != "")
        .select("lang", text_digest(), bits_per_byte.alias("rate"))
        .distinct()
        .groupBy("lang", "rate")
        .agg(F.count("rate").alias("texts"))
        .groupBy("lang")
        .agg(upper_quartile.alias("rate"), F.sum("texts").alias("texts"))
        .where(F.col("texts") >= _MIN_HELD_OUT)
        .collect()
    )
    if not baselines:
        return predictions_df
    rates = F.create_map(
        *(F.lit(value) for row in baselines for value in (row.lang, row.rate))
    )
    in_fold, out_of_fold = (
        F.concat("lang_pred", fold.cast("string"))
        for fold in (text_fold, 1 - text_fold)
    )
    rate = F.try_element_at(rates, out_of_fold)
    max_rate = max(row.rate for row in baselines)
    costs = _cross_validation_costs(trees, {row.lang for row in baselines})
    bits = F.least(
        F.try_element_at(costs, out_of_fold), F.try_element_at(costs, in_fold)
    )
    max_bits = max_cost_ratio * F.coalesce(rate, F.lit(max_rate)) * size + _SPARE_BITS
    return predictions_df.where(F.coalesce(bits <= max_bits, F.lit(True)))


def _cross_validation_costs(
    trees: Mapping[str, ContextTree], folds_with_baseline: set[str]
) -> Column:
    """Map each language fold to its code length for ``text``, or null if it is not evaluated.

    A fold is evaluated if it cannot contain the text, or if its opposite fold has no baseline.
    This does not depend on the prediction, so Spark runs both in the same Python worker. A UDF
    that depended on the prediction would need a second worker per core, with its own copy of the
    texts, and that worker would retain its memory through all later jobs.
    """
    names = list(trees)

    def should_evaluate(name: str, fold: int) -> bool:
        out_of_fold = f"{name[:-1]}{1 - fold}"
        return name == out_of_fold or out_of_fold not in folds_with_baseline

    def compute_costs(texts: list[bytes]) -> pa.Array:
        bits = np.full((len(texts), len(names)), np.nan)
        text_folds = np.array([zlib.crc32(text) % 2 if text else -1 for text in texts])
        for fold in (0, 1):
            rows = np.flatnonzero(text_folds == fold)
            tree_idx = [
                i for i, name in enumerate(names) if should_evaluate(name, fold)
            ]
            if len(rows) and tree_idx:
                fold_texts = [texts[i] for i in rows]
                eval_trees = [trees[names[i]] for i in tree_idx]
                bits[np.ix_(rows, tree_idx)] = code_lengths(
                    fold_texts, eval_trees, ORDER
                ).T
        return to_list_array(
            pa.array(bits.ravel(), from_pandas=True), np.full(len(texts), len(names))
        )

    return F.map_from_arrays(
        F.lit(names), text_udf(compute_costs, "array<double>")("text")
    )


def code_lengths(
    texts: Sequence[bytes], trees: Sequence[ContextTree], order: int
) -> np.ndarray:
    """Return the code length in bits for each tree (row) and non-empty text (column)."""
    encoded = pa.array(_extract_ngrams(texts, order)).dictionary_encode()
    distinct, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    occurrences = encoded.indices.to_numpy().astype(np.intp)
    starts = lengths_to_offsets([len(text) for text in texts])[:-1]
    return np.array(
        [
            np.add.reduceat(
                _ngram_code_lengths(tree, distinct)[rank][occurrences], starts
            )
            for tree in trees
        ]
    )


def _extract_ngrams(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Return the highest-order n-gram ending at each byte of the texts."""
    padded = (_START * 7).join([b"", *texts])
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
    starts = lengths_to_offsets([len(text) + 7 for text in texts])[1:-1]
    in_text = np.ones(len(windows), bool)
    in_text[concat_ranges(starts - 7, np.full(len(starts), 7))] = False
    return (windows & LOW_BYTE_MASKS[order + 1]).view(np.int64)[in_text]


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                ngrams, counts = (
                    pa.array(_extract_ngrams(texts, order)).value_counts().flatten()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _build_context_tree(counts: pa.Table, order: int) -> ContextTree:
    """Convert one language's counts, sorted by n-gram, into code lengths.

    After an escape, the bytes observed in the context are excluded from the next shorter one.
    This scales all remaining probabilities by the same factor, which is included in the escape cost.
    """
    tree: ContextTree = []
    lower_order_ngrams = np.arange(256)
    lower_order_probs = np.full(256, 1 / 256)
    for depth in range(order + 1):
        level = counts.filter(pc.equal(counts["depth"], depth))
        ngrams = level["gram"].to_numpy()
        count = level["count"].to_numpy()
        contexts, context_idx, n_distinct = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        total = np.bincount(context_idx, count) + n_distinct
        suffix_idx = np.searchsorted(
            lower_order_ngrams, ngrams % (1 << 8 * max(depth, 1))
        )
        remaining_mass = 1 - np.bincount(context_idx, lower_order_probs[suffix_idx])
        escape_probs = (
            n_distinct / total / np.maximum(remaining_mass, np.finfo(float).eps)
        )
        lower_order_ngrams = ngrams
        lower_order_probs = count / total[context_idx]
        tree.append(
            (ngrams, -np.log2(lower_order_probs), contexts, -np.log2(escape_probs))
        )
    return tree


def _ngram_code_lengths(tree: ContextTree, ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, including any escapes."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for depth, (known_ngrams, ngram_bits, contexts, escape_bits) in reversed(
        list(enumerate(tree))
    ):
        suffixes = ngrams[pending] & ((1 << 8 * (depth + 1)) - 1)
        found, positions = find_sorted(known_ngrams, suffixes)
        bits[pending[found]] += ngram_bits[positions]
        pending = np.delete(pending, found)
        suffixes = np.delete(suffixes, found)
        escaping, positions = find_sorted(contexts, suffixes >> 8)
        bits[pending[escaping]] += escape_bits[positions]
    bits[pending] += 8
    return bits
