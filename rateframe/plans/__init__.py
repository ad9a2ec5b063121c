"""Jobs over a release folder: cleaning recipes, profiles, features, models and revisions."""
