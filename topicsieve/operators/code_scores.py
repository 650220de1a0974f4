"""NumPy counting and scoring for large code sets, run on executors one bundle at a time."""

import sys
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from topicsieve.operators.bundles import bundles_of
from topicsieve.operators.sparse import Batches

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of codes that a task scores before pruning to each document's top k.
BLOCK_WIDTH = 16

_RANKED_CODES_SCHEMA = pa.schema(
    {"place": pa.int32(), "code": pa.string(), "log_score": pa.float64()}
)


def count_by_code(batches: Batches) -> Batches:
    """Per bundle, yield each ``token`` with its documents' ``code_nos`` and its ``counts`` per code.

    A document's tokens are counted once per distinct code. The null-token row holds the number of
    mentions of each code.
    """
    for vocabulary, bags in bundles_of(batches):
        doc_indices = bags["code_nos"].value_parent_indices().to_numpy()
        entries = []
        for code_no, positions in _group_indices_by_value(
            bags["code_nos"].flatten()
        ).items():
            code_bags = bags.select(["words", "tf"]).take(
                np.unique(doc_indices[positions])
            )
            word_ids, tf = (column.flatten().to_numpy() for column in code_bags.columns)
            counts = np.bincount(word_ids, tf, len(vocabulary) + 1).astype(np.int64)
            counts[-1] = len(positions)
            nonzero = np.flatnonzero(counts)
            entries.append(
                np.stack([nonzero, np.full(len(nonzero), code_no), counts[nonzero]])
            )
        entries = np.hstack(entries)
        word_ids, *columns = entries[:, np.argsort(entries[0], kind="stable")]
        offsets = np.searchsorted(word_ids, np.arange(len(vocabulary) + 2)).astype(
            np.int32
        )
        tokens = pa.concat_arrays([vocabulary, pa.nulls(1, vocabulary.type)])
        list_arrays = (pa.ListArray.from_arrays(offsets, column) for column in columns)
        yield pa.record_batch(
            [tokens, *list_arrays], names=["token", "code_nos", "counts"]
        )


class BundleScorer:
    """Scores a bundle's ``bags`` of words using the ``model_rows`` looked up for that bundle."""

    def __init__(
        self, bags: pa.RecordBatch, model_rows: pa.Table, decimals: int
    ) -> None:
        self._bags, self._decimals = bags, decimals
        self._n_words = pc.max(bags["words"].values).as_py() + 1
        self._codes = pa.table(model_rows["constants"].drop_null()).sort_by(
            [("code", "descending")]
        )
        self._rivals = _group_indices_by_value(self._codes["choice"])
        counts = model_rows["counts"].combine_chunks()
        self._word = model_rows["word_no"].to_numpy()[
            counts.value_parent_indices().to_numpy()
        ]
        code_nos, word_counts = counts.flatten().flatten()
        self._entries = _group_indices_by_value(code_nos)
        self._weights = np.log(word_counts.to_numpy() + 1)

    def best(self, choice: str, k: int) -> pa.Table:
        """Return each document's top ``k`` codes: ``doc_id``, ``place``, ``code``, ``log_score``."""
        doc_indices = np.arange(len(self._bags))
        ranked = enumerate(zip(*self._rank(doc_indices, choice, k)), 1)
        return self._table(
            (doc_indices, rank, codes, scores) for rank, (codes, scores) in ranked
        )

    def walk(self, choice: str) -> pa.Table:
        """Descend the code hierarchy greedily. Like :meth:`best`, but ``place`` is the depth."""
        results = []
        stack = [(np.arange(len(self._bags)), 1, choice)]
        while stack:
            doc_indices, depth, choice = stack.pop()
            for codes, scores in zip(*self._rank(doc_indices, choice, 1)):
                results.append((doc_indices, depth, codes, scores))
                children = _group_indices_by_value(self._codes["below"].take(codes))
                stack += [
                    (doc_indices[positions], depth + 1, child)
                    for child, positions in children.items()
                ]
        return self._table(results)

    def _rank(
        self, doc_indices: np.ndarray, choice: str, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top codes and scores, one row per rank. The code that sorts last wins ties."""
        bags = self._bags.take(doc_indices)
        word_ids, tf = (bags[name].flatten().to_numpy() for name in ("words", "tf"))
        offsets = bags["words"].offsets.to_numpy()[:-1]
        n_tokens = bags["n_tokens"].to_numpy()

        def score_code(code: dict) -> np.ndarray:
            weights = np.zeros(self._n_words)
            entry_indices = self._entries.get(code["code_no"], [])
            weights[self._word[entry_indices]] = self._weights[entry_indices]
            weighted_sum = np.add.reduceat(tf * weights[word_ids], offsets)
            return code["log_prior"] + weighted_sum - n_tokens * code["cost"]

        codes, scores = np.zeros((0, len(doc_indices)), int), np.zeros(
            (0, len(doc_indices))
        )
        candidates = self._rivals.get(choice, [])
        for start in range(0, len(candidates), BLOCK_WIDTH):
            block = candidates[start : start + BLOCK_WIDTH]
            codes = np.vstack([codes, block[:, None].repeat(len(doc_indices), axis=1)])
            scores = np.vstack(
                [scores, *map(score_code, self._codes.take(block).to_pylist())]
            )
            order = np.argsort(-scores.round(self._decimals), axis=0, kind="stable")[:k]
            codes, scores = (
                np.take_along_axis(matrix, order, axis=0) for matrix in (codes, scores)
            )
        return codes, scores

    def _table(self, results: Iterable[tuple]) -> pa.Table:
        schema = _RANKED_CODES_SCHEMA.insert(0, self._bags.schema.field("doc_id"))
        tables = [schema.empty_table()]
        for doc_indices, rank, codes, scores in results:
            doc_ids = self._bags["doc_id"].take(doc_indices)
            ranks = np.full(len(doc_indices), rank)
            columns = [doc_ids, ranks, self._codes["code"].take(codes), scores]
            tables.append(pa.table(columns, schema=schema))
        return pa.concat_tables(tables)


def _group_indices_by_value(values: pa.Array | pa.ChunkedArray) -> dict:
    """Map each distinct value to the indices at which it occurs, in ascending order."""
    values = pd.Series(np.asarray(values))
    return values.groupby(values).indices
