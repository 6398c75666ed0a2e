"""Edge-case tests for each job, using small inputs and hand-computed expected rows."""
