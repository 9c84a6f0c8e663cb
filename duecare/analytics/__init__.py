"""Reports and audits over health records, the ledger, gateway replies and the programme report."""
