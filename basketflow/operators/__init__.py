"""Relational steps of the pipeline: staging, marts, KPIs, checks and audits."""
