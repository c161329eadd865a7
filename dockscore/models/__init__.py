"""Fitted models and iterative solvers, with per-supplier and per-item parameters stored as DataFrames."""
