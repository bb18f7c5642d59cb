"""Jobs built from the operators: single runs, multi-day rebuilds and timelines."""
