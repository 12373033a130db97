"""Column helpers shared by the jobs: money, calendar periods, text, rules, keys."""
