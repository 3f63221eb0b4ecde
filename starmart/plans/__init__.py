"""Travel-domain jobs: staging, star, queries, checks, loads and models."""
