"""Video game matches: three bucketed fact tables, two dimension tables, their star join and leaderboards."""
