"""Query planning utilities for reliable jobs at scale: checkpoints, size checks, skew-aware joins."""
