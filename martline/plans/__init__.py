"""Queries, one function of (spark, root) each, over a folder of Parquet tables.

`bank` and `warehouse` hold the client warehouse (bands, wide table, hourly
snapshot, mart, export); `people`, `text`, `numbers`, `hr`, `music` and
`fruit` hold the feed queries. Reference SQL for a query is a module
constant beside it.
"""
