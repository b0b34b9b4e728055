"""A merge-on-read table that maintains the latest row per key across batches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallygraph.operators.keyed import latest_per_key, lookup
from tallygraph.sources.dataset import Dataset
from tallygraph.workspace import measure

# Compact the delta table into the base table once the ratio of delta rows to base rows reaches this threshold.
COMPACTION_RATIO = 0.1


class MergeOnReadTable:
    """The dataset table ``name``, in which each key resolves to the row with the highest ``version``.

    Rewriting a large table for every small batch would cause heavy write amplification. Instead, batches are appended
    to a delta table that ``read`` merges with the base table, and the two are compacted once the delta-to-base
    row ratio reaches ``fold_ratio``. Null versions rank lowest, and keys may contain nulls.
    """

    def __init__(
        self,
        dataset: Dataset,
        name: str,
        keys: Sequence[str],
        version: str,
        fold_ratio: float = COMPACTION_RATIO,
    ) -> None:
        self._dataset = dataset
        self._name = name
        self._recent = f"{name}_recent"
        self._keys = list(keys)
        self._version = version
        self._fold_ratio = fold_ratio

    def read(self) -> DataFrame:
        """Read the table as of the last commit."""
        base_df = self._dataset.read(self._name)
        return (
            self._merged(base_df, self._dataset.read(self._recent))
            if self._dataset.count(self._recent)
            else base_df
        )

    def merge(
        self, updates_df: DataFrame, batch_ids: Mapping[str, int] | None = None
    ) -> None:
        """Upsert a batch and commit, evaluating the batch only once."""
        dataset = self._dataset
        batch = measure(latest_per_key(updates_df, self._keys, self._version))
        if dataset.count(self._recent) + batch.count < self._fold_ratio * dataset.count(
            self._name
        ):
            dataset.write(append={self._recent: batch.rows})
        else:
            delta_df = (
                batch.rows.unionByName(dataset.read(self._recent))
                if self._recent in dataset
                else batch.rows
            )
            base_df = (
                self._merged(dataset.read(self._name), delta_df)
                if self._name in dataset
                else delta_df
            )
            dataset.write(
                replace={self._name: base_df, self._recent: delta_df.limit(0)}
            )
        dataset.commit({"keys_merged": batch.count}, batch_ids)

    def _merged(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        delta_keys = delta_df.select(self._keys).distinct()
        candidates_df = lookup(
            base_df, delta_keys, self._keys, "left_semi", nulls_match=True
        ).unionByName(delta_df)
        unchanged_df = lookup(
            base_df, delta_keys, self._keys, "left_anti", nulls_match=True
        )
        return unchanged_df.unionByName(
            latest_per_key(candidates_df, self._keys, self._version)
        )
