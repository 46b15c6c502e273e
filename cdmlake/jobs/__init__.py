"""Load jobs: audited table loads, strict loads, quarantine, restart-safe loads and merges."""
