"""Plans: the five models, refresh runs, reports and audits built on them."""
