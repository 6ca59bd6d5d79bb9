-- uses: dq_model_checks
SELECT *, (SELECT bool_and(passed) FROM dq_model_checks) AS run_ok FROM smart_traders
