"""Typed scans of the store tables, write layouts and table snapshots."""
