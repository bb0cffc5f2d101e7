"""Continuous jobs over deliveries that land as files: daily sales totals, stock balances
and the order-line ingest, each resumable from its checkpoint without double counting."""

__all__ = []
