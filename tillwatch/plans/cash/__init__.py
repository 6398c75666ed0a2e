"""Cash operations: machine cash intake, collections and bank deposit reconciliation."""
