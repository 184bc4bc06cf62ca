"""Jobs that write: guarded appends, laid-out copies, per-day publishing and SQL registration."""
