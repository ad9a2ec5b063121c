"""rateframe: Spark jobs that clean, profile, model and revise a survey of published rates."""
