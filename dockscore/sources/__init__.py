"""Readers for ERP tables and exports, and writers for results and scratch data."""
