"""Structured Streaming jobs over landing folders: account files and the sales feed."""

from martline.streaming.corrections import correct_batch, start_mart_corrections
from martline.streaming.ingest import ACCOUNT_SCHEMA, landed_accounts, start_account_ingest
from martline.streaming.refresh import RefreshTargets, refresh_batch, start_mart_refresh
from martline.streaming.sales import load_sales_batch, start_sales_load

__all__ = ["ACCOUNT_SCHEMA", "RefreshTargets", "correct_batch", "landed_accounts", "load_sales_batch", "refresh_batch",
           "start_account_ingest", "start_mart_corrections", "start_mart_refresh", "start_sales_load"]
