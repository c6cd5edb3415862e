-- needs: store_facts
SELECT * FROM facts
