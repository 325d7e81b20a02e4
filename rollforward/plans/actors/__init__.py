"""Film actors: a cumulative dimension of credits and an SCD2 history of each actor's status."""
