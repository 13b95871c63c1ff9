def by_id(df, key="doc_id"):
    """The rows of ``df`` by their id; ids must not repeat."""
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found
