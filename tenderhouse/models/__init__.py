"""Statistical models for contracts: categories, risk, amounts, forecasts and entity resolution."""
