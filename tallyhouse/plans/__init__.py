"""Jobs that write data: loading, publishing, maintenance and reporting, plus dry runs and failure simulations."""
