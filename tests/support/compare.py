"""Helpers for comparing results as multisets of rows."""

import math
from collections import defaultdict


def group_by_key(rows, key_fn):
    """Group rows into lists by key."""
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def _mask_floats(row):
    return tuple(float if isinstance(value, float) else value for value in row)


def assert_rows(actual, expected, tolerance=1e-6):
    """Assert that the rows match in any order, comparing floats within an absolute tolerance."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    unmatched = group_by_key(map(tuple, expected), _mask_floats)
    unexpected = []
    for row in map(tuple, actual):
        candidates = unmatched[_mask_floats(row)]
        for i, candidate in enumerate(candidates):
            if all(
                a == b or math.isclose(a, b, rel_tol=1e-13, abs_tol=tolerance)
                for a, b in zip(row, candidate)
            ):
                del candidates[i]
                break
        else:
            unexpected.append(row)
    missing = [row for rows in unmatched.values() for row in rows]
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df, duck, sql):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    cursor = duck.execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_rows(df, cursor.fetchall())


def connected_components(nodes, edges):
    """Map each node to its connected component, a single set shared by all its members."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
