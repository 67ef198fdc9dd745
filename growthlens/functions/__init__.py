"""Column expressions shared by the jobs: label cleaning, scan codes, seeded ordering, growth scoring."""
