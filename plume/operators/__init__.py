"""DataFrame-in, DataFrame-out building blocks: cleaning, summaries, features,
exploration, models, evaluation, selection and tuning."""
