"""DataFrame transformations, usable with ``DataFrame.transform``.

Reports take ``(records, resolver)``. They read only the record columns they need, so the records
may be raw or already curated.
"""
