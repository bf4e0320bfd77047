"""Plans: the warehouse models, builds and reports, each a job over an archive folder."""
