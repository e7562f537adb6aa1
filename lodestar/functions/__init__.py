"""Column expressions shared by the jobs: tokenizers, cleaners and dictionary matchers."""
