"""Training sequences of a fixed length, filled with documents that share rare words.

Documents are tokenized once and dealt, neighbours by MinHash together, into index shards of bounded
size. In each shard a BM25 inverted index over token ids returns the unused neighbours of a seed
document, best first, and they fill its window. The document that no longer fits is cut, and its rest
seeds the next window, so only the last window of a shard can have room left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.sources.saved import saved
from racemart.llm.vocabulary import Encoder, folder

END = 1
VOCABULARY = 1 << 16
#: Tokens of one index shard, about; and of one task.
SHARD_TOKENS, TASK_TOKENS = 1_000_000, 8_000_000
QUERY_TERMS, NEIGHBOURS, K1, B = 12, 64, 1.2, 0.75

TOKENS = "id long, size long, near long, ids binary"
PIECES = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def tokenize(docs: DataFrame, id_col: str, text_col: str, path: str | None) -> DataFrame:
    """Id, number of tokens with the closing one, a MinHash of the token ids, and the ids in 16 bits each."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(folder(path))
        for frame in batches:
            coded = [encoder.encode(text or "") + END.to_bytes(2, "little") for text in frame["text"]]
            near = [int((np.frombuffer(ids, "<u2").astype(np.uint32) * np.uint32(2654435761)).min()) for ids in coded]
            yield pd.DataFrame({"id": frame["id"], "size": [len(ids) // 2 for ids in coded], "near": near, "ids": coded})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(run, TOKENS)


def _document_counts(tokens: DataFrame) -> np.ndarray:
    """In how many documents each token id occurs: at most one number per id of the vocabulary."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(VOCABULARY, np.int64)
        for frame in batches:
            for ids in frame["ids"]:
                counts[np.unique(np.frombuffer(ids, "<u2"))] += 1
        yield pd.DataFrame({"token": np.nonzero(counts)[0], "n": counts[counts > 0]})

    counts = np.zeros(VOCABULARY)
    for row in tokens.select("ids").mapInPandas(run, "token int, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row["token"]] = row["n"]
    return counts


class Shard:
    """BM25 inverted index of some documents, from which used ones are taken out."""

    def __init__(self, ids: list[np.ndarray], idf: np.ndarray):
        sizes = np.array([len(own) for own in ids])
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        terms, docs, weights, self.queries = [], [], [], []
        for i, own in enumerate(ids):
            term, count = np.unique(own, return_counts=True)
            weight = idf[term] * count * (K1 + 1) / (count + norm[i])
            terms.append(term), docs.append(np.full(len(term), i, np.int32)), weights.append(weight)
            self.queries.append(term[np.argsort(-weight, kind="stable")[:QUERY_TERMS]])
        terms, docs, weights = map(np.concatenate, (terms, docs, weights))
        order = np.argsort(terms, kind="stable")
        self.docs, self.weights = docs[order], weights[order]
        self.ends = np.searchsorted(terms[order], np.arange(VOCABULARY + 1))
        self.unused = np.ones(len(ids), bool)

    def neighbours(self, seed: int) -> list[int]:
        """Unused documents that share the seed's heaviest terms, best first."""
        scores = np.zeros(len(self.unused))
        for term in self.queries[seed]:
            part = slice(self.ends[term], self.ends[term + 1])
            scores[self.docs[part]] += self.weights[part]
        scores *= self.unused
        best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
        best = best[np.lexsort((best, -scores[best]))]
        return best[scores[best] > 0].tolist()


def fill_windows(ids: list[np.ndarray], idf: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Document, start, length, window and offset of each piece; every token lies in exactly one piece."""
    shard, window, used, following, queue = Shard(ids, idf), 0, 0, 0, []
    while True:
        queue = [doc for doc in queue if shard.unused[doc]]
        if queue:
            doc = queue.pop(0)
        else:
            while following < len(ids) and not shard.unused[following]:
                following += 1
            if following == len(ids):
                return
            doc = following
        shard.unused[doc] = False
        seeds, start = used == 0 or not queue, 0
        while start < len(ids[doc]):
            taken = min(length - used, len(ids[doc]) - start)
            yield doc, start, taken, window, used
            start, used = start + taken, used + taken
            if used == length:  # the rest of this document seeds the next window
                window, used, seeds = window + 1, 0, True
        if seeds:
            queue = shard.neighbours(doc)


def pack(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, path: str | None = None
) -> DataFrame:
    """All tokens of all documents in sequences of ``length`` tokens: one row per piece of a document.

    Columns: id, ``start`` and ``length`` in the document, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, and ``ids`` (little-endian, 32 bits each). Every document ends with token 1, so a
    null or empty text still has one token. Repeated rows are packed each. ``path`` is the folder of
    vocabulary files (default: the one that TOKENIZER_DIR names).
    """
    tokens = saved(tokenize(docs, id_col, text_col, path))
    counts = _document_counts(tokens)
    rows, total = tokens.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    idf = docs.sparkSession.sparkContext.broadcast(np.log1p((rows - counts + 0.5) / (counts + 0.5)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, held, size = (TaskContext.get().partitionId() << 33), [], 0

        def packed() -> pd.DataFrame:
            ids = [np.frombuffer(own, "<u2") for _, own in held]
            rows = [
                (held[doc][0], start, taken, len(ids[doc]), sequence + window, offset, ids[doc][start : start + taken].astype("<u4").tobytes())
                for doc, start, taken, window, offset in fill_windows(ids, idf.value, length)
            ]
            return pd.DataFrame(rows, columns=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]).astype({"id": "Int64"})

        for frame in batches:
            for doc, ids in zip(frame["id"].astype("Int64"), frame["ids"], strict=True):
                held.append((doc, ids))
                size += len(ids) // 2
                if size >= SHARD_TOKENS:
                    yield (done := packed())
                    sequence, held, size = int(done["sequence_id"].max()) + 1, [], 0
        if held:
            yield packed()

    order = ["near", "size", "id"]
    dealt = tokens.repartitionByRange(max(1, math.ceil(total / TASK_TOKENS)), *order).sortWithinPartitions(*order)
    return dealt.select("id", "ids").mapInPandas(run, PIECES).withColumnRenamed("id", id_col)
