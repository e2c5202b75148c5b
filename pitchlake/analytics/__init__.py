"""Football analytics: DataFrame transformations over event facts, lineups and tracking frames."""
