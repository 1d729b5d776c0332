"""DataFrame operators: cleaning, profiling, breakdowns, rankings, KPIs and sketches."""
