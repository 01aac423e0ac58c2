"""End-to-end jobs: each takes a session and a folder of tables and returns
its result as a DataFrame (writing reports where the job calls for it)."""
