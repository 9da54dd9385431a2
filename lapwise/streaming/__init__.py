"""Result tables that Structured Streaming keeps up to date from the live timing feed."""
