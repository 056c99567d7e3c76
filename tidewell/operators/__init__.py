"""Source-agnostic DataFrame transforms."""
