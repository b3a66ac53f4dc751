"""Load orchestration: which tables a batch writes, their inputs, and how a batch is committed."""
