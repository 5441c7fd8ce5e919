"""Operational reports on order activity, backup submissions, reconciliation and laboratory turnaround time."""
