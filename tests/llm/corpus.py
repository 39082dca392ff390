"""Synthetic data helpers for the corpus tests."""

import pyarrow as pa

# Possible input column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row identity size serial key kept spans guess Score offset copies line a.b".split()
)


def words(rng, count, vocabulary=10**6):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def mutate_words(rng, original, num_changes):
    """Return a copy of the word list with `num_changes` words randomly replaced."""
    mutated = list(original)
    for position in rng.sample(range(len(mutated)), num_changes):
        (mutated[position],) = words(rng, 1)
    return mutated


def assign_random_ids(rng, texts):
    """Pair each text with a unique random ID, which may be negative."""
    return list(zip(rng.sample(range(-50, 3 * len(texts)), len(texts)), texts))


def table(spark, rows, **column_types):
    """Build a multi-partition DataFrame, adding the conflicting columns filled with "given"."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    conflicting_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["given"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(conflicting_columns | columns)).repartition(3)


def documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def passes_through(row, *replaced):
    """Return whether the conflicting input columns are unchanged, ignoring those in `replaced`."""
    return all(
        row[name] == "given"
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in replaced
    )


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted([components[src], components[dst]])
        components = {
            node: low if label == high else label for node, label in components.items()
        }
    return components
