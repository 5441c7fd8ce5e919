"""Data profiling: summary statistics and plot data for exploratory analysis."""
