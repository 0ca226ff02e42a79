"""Helpers for operators that walk over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblioflow.session import new_table_path

#: Rows per Arrow batch. A batch holds whole texts, so it is kept small.
TEXTS_PER_BATCH = 1000


def read_texts(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table below ``root``, read so that batches of whole texts stay small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return spark.read.parquet(f"{root}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    The files survive lost executors, and later steps read only the columns
    that they need.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_columns(df: DataFrame, source: str, fields: list[T.StructField],
                compute: Callable[[], Callable[[list], list[pa.Array]]]) -> DataFrame:
    """``df`` with columns computed from the values of column ``source``.

    ``compute`` runs once per task and returns the function for one batch.
    Columns of ``df`` that have a new column's name are replaced.
    """
    names = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in names or c == source]
    temporary = source in kept and source.lower() in names
    if temporary:
        raise ValueError(f"column {source} cannot be replaced by a column made from it")
    df = df.select(*[F.col(f"`{c}`") for c in kept])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = compute()
        for batch in batches:
            made = step(batch.column(kept.index(source)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, *made],
                                             names=[*kept, *(f.name for f in fields)])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *fields]))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def hashed_share(key: Column, share: float | Column) -> Column:
    """True for about ``share`` of the keys, always the same ones."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.lit(1_000_000) * share


class WordMemo(dict):
    """Word to number, with the words that have come up since the last visit.

    Natural text repeats its words, so operators work once per distinct word
    and look the rest up. ``limit`` bounds the memory: once that many words
    are known, the memo starts afresh.
    """

    def __init__(self, limit: int = 400_000) -> None:
        super().__init__()
        self.limit, self.fresh = limit, []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def numbers(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word of all texts, and each text's word count.

        Words take far more memory than their numbers, so one text's are held at a time.
        """
        found = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in texts]
        return np.concatenate([np.empty(0, np.int64), *found]), np.array([len(f) for f in found], np.int64)


def sums_by_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over consecutive runs of ``sizes`` rows; 0 for an empty run."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]
