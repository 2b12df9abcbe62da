"""Column expressions shared by the jobs: cleaning, number grammars, exact means, keyword rules."""
