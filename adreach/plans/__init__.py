"""Whole-job plans: household feature tables, campaign read-outs, incremental merge and models."""
