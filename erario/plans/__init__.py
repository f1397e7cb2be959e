"""Pipeline orchestration: which layers a run builds, in what order, and what it can skip."""
