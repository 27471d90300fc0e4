"""Table lifecycle operations: appends, corrections, time travel, evolution and maintenance."""
